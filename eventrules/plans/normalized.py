"""One typed table for the events of all sensors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrules.functions.workspace import run_dir
from eventrules.operators.events import DOC, FIELDS, good_events
from eventrules.plans import jobs as J
from eventrules.sources.sinks import publish_table, read_published

ACCOUNT_FIELDS = ("User", "user", "TargetUserName")
ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z?\z"
SLASHED_TIME = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799  # of the years 1 to 9999


def kind(field: str) -> Column:
    return F.schema_of_variant(F.try_element_at(DOC, F.lit(field)))


def text_of(field: str) -> Column:
    """The field's text if it is a JSON string that isn't empty, else NULL."""
    text = F.try_element_at(FIELDS, F.lit(field))
    return F.when((kind(field) == "STRING") & (text != ""), text)


def account() -> Column:
    """The account that an event names, without its domain."""
    name = F.substring_index(F.coalesce(*map(text_of, ACCOUNT_FIELDS)), "\\", -1)
    return F.when(name != "", name)


def event_time(field: str = "timestamp") -> Column:
    """The event's own time in UTC; NULL if it has none or one that can't be."""
    text = text_of(field)
    known = (text.rlike(ISO_TIME) | text.rlike(SLASHED_TIME)) & ~text.startswith("0000")
    written = F.when(known, F.translate(text, "/Z", "-")).try_cast("timestamp_ntz")
    seconds = F.when(kind(field) == "BIGINT", F.try_element_at(FIELDS, F.lit(field))).try_cast("long")
    seconds = F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)
    return F.coalesce(written, F.timestamp_add("SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")))


def normalize(events: DataFrame) -> DataFrame:
    """One row for each different message text, with the place and time of its first arrival.

    Texts are told apart by their digest, and each is reduced to the typed columns before rows meet.
    """
    typed = F.struct(
        F.col("kafka_ts").alias("arrived_ts"), "record_id", event_time().alias("own_ts"), text_of("source").alias("source"),
        text_of("host").alias("host"), account().alias("account"), text_of("src_ip").alias("src_ip"), text_of("dst_ip").alias("dst_ip"),
    )
    first = good_events(events).groupBy(F.sha2("value", 256).alias("digest")).agg(F.min(typed).alias("first")).select("first.*")
    return first.select(
        "record_id", "arrived_ts", F.coalesce("own_ts", "arrived_ts").alias("event_ts"), F.col("own_ts").isNull().alias("guessed"),
        "source", "host", "account", "src_ip", "dst_ip",
    )


def normalize_events(spark: SparkSession, base: str) -> DataFrame:
    """Publish all events as a typed table by day of the event; refused messages go to a table beside it, with the reason."""
    events = J.events(spark, base)
    refused = events.where("error IS NOT NULL").select(*J.KEYS, "kafka_ts", "value", F.col("error").alias("reason"))
    publish_table(refused, run_dir(spark, "refused-events"))
    out = run_dir(spark, "normalized-events")
    normal = normalize(events)
    publish_table(normal.withColumn("day", F.to_date("event_ts")).hint("rebalance", "day"), out, by="day")
    return read_published(spark, out).select(normal.columns)
