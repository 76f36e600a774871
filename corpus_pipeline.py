"""From raw documents to training encodings: filter, de-duplicate, decontaminate, encode.

Each stage takes (spark, docs, sf_dir) and returns a table that is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncsmith.llm import decontamination, jobs, near_duplicates, quality, segmentation
from syncsmith.llm.storage import materialize
from syncsmith.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = jobs.quality_model(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    scored = quality.score_quality(docs, model, score_column="_score")
    return scored.where(F.col("_score") >= jobs.ACCEPTED).drop("_score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of similar ones, and all without id."""
    first = near_duplicates.similar_documents(docs).where("class_id = doc_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    cleaned = decontamination.remove_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Distinct random encodings of each text, for training with varied segmentations."""
    return segmentation.encode_samples(docs, jobs.tokenizer_file("piece_bpe_32k.model"), jobs.SAMPLES)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
