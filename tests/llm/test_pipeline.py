"""The corpus pipeline, stage by stage."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents(spark, data_dir):
    base = str(data_dir / "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    long_enough = docs.where(F.size(F.split(F.trim("text"), r"\s+")) >= 20).select("doc_id")  # shorter texts are rejected
    clean = labels.where("quality = 1 and toxic = 0").join(long_enough, "doc_id").select("doc_id")
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, docs, base).cache()
        assert kept.columns == docs.columns
        before, after = (d.join(clean, "doc_id", "left_semi").count() for d in (docs, kept))
        assert after >= 0.99 * before and kept.count() < docs.count()
        docs = kept


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (1, text), (None, text + " more"), (2, "something else"), (None, "no id"), (3, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("made up"))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    texts = [r.text for r in kept.collect()]
    assert kept.columns == docs.columns and len(texts) == 5
    assert sorted(t[:5] for t in texts if t) == ["no id", "somet", "word0"]


def test_run_packs_what_is_left(spark, data_dir):
    packed = corpus_pipeline.run(spark, str(data_dir / "sf0.001"))
    assert packed.count() > 0 and packed.where("length > 4096").count() == 0
