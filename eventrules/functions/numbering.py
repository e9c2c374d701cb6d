"""Dense 1-based numbering of topic messages, without a window over all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Messages of a topic partition are ranked in ranges of so many offsets.
OFFSETS = 100_000


def number_rows(df: DataFrame, partition: str, offset: str, name: str) -> DataFrame:
    """Add column ``name``, the 1-based rank of each row by ``partition`` and ``offset``; NULLs come first.

    Rows are ranked within fixed ranges of offsets, and the rows of all earlier ranges are added. The ranges follow
    from the values alone, so every step that works them out again gets the same ones. Only the table of ranges, one
    row for each, is ordered as a whole.
    """
    ranges = ["_part", "_range"]
    ranged = df.withColumns({"_part": F.col(partition), "_range": F.floor(F.col(offset) / OFFSETS)})
    before = Window.orderBy(*ranges).rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*ranges).agg(F.count("*").alias("_n"))
    starts = starts.select(
        F.col("_part").alias("_p"), F.col("_range").alias("_r"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    ranked = ranged.withColumn("_rank", F.row_number().over(Window.partitionBy(*ranges).orderBy(offset)))
    same = F.col("_part").eqNullSafe(F.col("_p")) & F.col("_range").eqNullSafe(F.col("_r"))
    return ranked.join(starts, same).withColumn(name, F.col("_start") + F.col("_rank")).drop(
        "_part", "_range", "_rank", "_p", "_r", "_start"
    )
