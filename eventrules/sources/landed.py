"""Readers for landed topic tables and event-file tables.

A landed topic table has one row per message: ``record_id, topic,
kafka_partition, kafka_offset, kafka_ts, msg_key, value``.  The same columns
come from Spark's Kafka source through ``from_kafka``, so every job accepts
either a landed table or a live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_MESSAGES = "event_messages"
RULE_MESSAGES = "rule_messages"
EVENT_FILES = "event_files"

TOPIC_SCHEMA = (
    "record_id BIGINT, topic STRING, kafka_partition INT, kafka_offset BIGINT, "
    "kafka_ts TIMESTAMP_NTZ, msg_key STRING, value STRING"
)
FILES_SCHEMA = "file_id BIGINT, path STRING, modified_ts TIMESTAMP_NTZ, content STRING"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def read_event_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, EVENT_MESSAGES)


def read_rule_messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, RULE_MESSAGES)


def read_event_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, EVENT_FILES)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder on the cluster's file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(jpath).isDirectory())


def stream_table(spark: SparkSession, base: str, name: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Landed table ``<base>/<name>.parquet`` read as a stream of its files.

    A table written as a folder streams its part files; a table landed as a
    single file is picked out of ``base`` by name.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(base, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Kafka source rows (batch or stream) in the landed-table shape.

    Kafka gives no landing id; ``record_id`` is NULL and consumers key rows by
    (partition, offset).
    """
    return kafka_df.select(
        F.lit(None).cast("bigint").alias("record_id"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> dict[str, str]:
    """Options for ``spark.read/readStream.format('kafka')`` reading a whole topic."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
