"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before kept, and the folder of the tables.
All stages but the last return rows of ``docs`` as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrules.functions.workspace import saved
from eventrules.llm import jaccard_join, line_quality, packing, queries, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones doesn't find toxic. NULL and empty texts are scored like others."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, sf_dir))
    return scored.where("predicted = 0").select(docs.columns)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are mostly text. Those without text go; rows that repeat are judged alike."""
    return line_quality.clean_lines(docs).where("kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Rows are told apart by their place in the table, so those without an id or with the same one are judged as well.
    """
    row = "row" + "_" * max(map(len, docs.columns))  # no column is called that
    placed = docs.withColumn(row, F.monotonically_increasing_id())
    groups = jaccard_join.near_duplicates(placed, doc_id=row)
    firsts = groups.where(F.col(row) == F.col("component_id")).select(row)
    return placed.join(firsts, row, "left_semi").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of up to 4096, one row for each piece of a document. NULL and empty texts have an end token only."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
