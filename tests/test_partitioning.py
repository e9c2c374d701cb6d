"""Spreading inputs over tasks."""

from pyspark.sql import functions as F

from eventrules.functions.partitioning import spread


def test_one_large_row_group_is_read_by_many_tasks(spark, tmp_path):
    """The scan has many splits here, but one of them holds all rows."""
    path = str(tmp_path / "landed.parquet")
    spark.range(20_000).withColumn("text", F.sha2(F.col("id").cast("string"), 256)).coalesce(1).write.parquet(path)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "50000")
        landed = spark.read.parquet(path)
        assert landed.rdd.getNumPartitions() > 4
        sizes = [r["count"] for r in spread(landed).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, value in before.items():
            spark.conf.set(k, value)
    assert sum(sizes) == 20_000 and len(sizes) >= 4 and max(sizes) < 10_000
