"""From raw documents to a training mix: five filters in a row, each reading what the one before has kept.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/mix")

The folder holds the tables documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.leaks import find_leaks
from martflow.llm.line_quality import THRESHOLD, score_quality, train
from martflow.llm.line_runs import remove_repeated_runs
from martflow.llm.mixing import mix_sources
from martflow.llm.near_copies import near_copies
from martflow.session import materialize
from martflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the line model, trained on the labelled ones, finds bad."""
    model = train(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    bad = score_quality(docs, model).where(F.col("score") < THRESHOLD).select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Delete line runs seen before, and the documents of which nothing else is left; n_chars, if there, follows."""
    cut = max(docs.columns, key=len) + "_cut"  # a name that no column has
    kept = remove_repeated_runs(docs, runs=cut).where(F.col(cut).isNull() | (F.col("text") != ""))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col(cut).isNull(), F.col("n_chars"))
                               .otherwise(F.char_length("text").cast("bigint")))
    return kept.select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group that has 80% or more of its word pairs in common."""
    others = near_copies(docs, size=2).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    leaked = find_leaks(docs, read_table(spark, base_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or thin out the sources to their target weights."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near-copy removal", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared work folder before the next reads it."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir))
    return docs
