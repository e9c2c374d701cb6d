"""Detection over a folder tree of JSON event files, with text output and a quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrules.functions.partitioning import spread
from eventrules.operators import detect as D
from eventrules.operators.encode import UNFINISHED, encode_matches, with_unfinished_json
from eventrules.operators.files import decode_event_files
from eventrules.operators.predicates import rule_set


def read_event_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Whole files ``<file_id>.json`` at any depth, as ``file_id``, ``path`` and ``content``; empty files have no row."""
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").text(folder, wholetext=True)
    file_id = F.regexp_extract("_metadata.file_name", r"^([0-9]+)\.json$", 1).try_cast("long")
    return files.select(file_id.alias("file_id"), F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


@dataclass
class FolderOutput:
    """Where a run writes: match records, those alone as text with one JSON object a line, and what was refused."""

    records: str
    text: str
    quarantine: str


def detect_event_folder(spark: SparkSession, folder: str, rules: DataFrame, out: FolderOutput) -> DataFrame:
    """Detect over all files below ``folder`` and write the results; returns the match records.

    Files and elements that aren't events never stop the run.  They go to the quarantine with their path and reason.
    """
    elements = decode_event_files(spread(read_event_folder(spark, folder)))
    elements.where("error IS NOT NULL").select("file_id", "path", "elem_no", "error").write.parquet(out.quarantine)
    events = with_unfinished_json(elements, None)
    matches = encode_matches(D.detect(events, rule_set(rules), ["file_id", "elem_no", UNFINISHED]))
    matches.select("file_id", "elem_no", "match_no", "rule_seq", "value").write.parquet(out.records)
    records = spark.read.parquet(out.records)
    records.select("value").write.text(out.text)
    return records
