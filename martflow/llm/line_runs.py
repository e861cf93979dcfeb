"""Removal of runs of lines that were seen before in a corpus."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.session import materialize
from martflow.sources.tables import read_table

MIN_LINES = 3
MIN_CHARS = 20


SUFFIX = ["doc_id", "version", "line"]


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Rank suffixes (``SUFFIX``, own, size) by ``keys``, equal keys alike; those whose keys occur once are done and drop out.

    Suffixes of equal rank are an interval of the suffix array; ``first`` is its
    earliest member by document and line.
    """
    repeated = suffixes.groupBy(*keys).agg(F.count("*").alias("n"), F.min(F.struct(*SUFFIX)).alias("first")).where("n > 1").drop("n")
    parts = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranks = materialize(repeated.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
                        .withColumn("next_rank", F.monotonically_increasing_id()))
    return suffixes.join(ranks, keys).select(*SUFFIX, "own", "size", F.col("next_rank").alias("rank"), "first")


def repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS) -> DataFrame:
    """The maximal runs of lines to delete from each document: doc_id, version (a hash of the text) and ``runs``.

    A run has start, end, and the doc_id and line at which its longest part stands first.
    It counts if it has ``min_lines`` lines or, however few its lines are, ``min_chars``
    characters without the blanks around lines.  So a passage on one line counts, and a
    lone "Yes." or closing bracket does not.

    The suffixes of the documents' line sequences are sorted by prefix doubling: the
    ranks of two suffixes ``w`` lines apart, by their first ``w`` lines each, give the
    first one's rank by ``2 w`` lines.  (Up to ``min_lines`` the width grows by one, so
    that short runs are judged exactly.)  Suffixes of equal rank are the intervals of the
    suffix array that have a common prefix of that length.  All members but the first,
    by doc_id and line, begin a later copy.  The rounds end when no two suffixes are
    alike, after about the logarithm of the longest repeated run.  Overlapping and
    touching copies join to maximal runs.

    Blank lines are skipped: they neither make nor break a run.  ``start`` and ``end``
    (exclusive) count the document's other lines from 0.  Null and empty texts have no
    lines.  Rows that repeat a doc_id and its text are one document.
    """
    size = F.char_length(F.trim("body"))
    lines = (docs.select("doc_id", F.xxhash64("text").alias("version"),
                         F.posexplode(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")).alias("line", "body"))
             .select(*SUFFIX, size.alias("own"), size.alias("size"), F.xxhash64("body").alias("a"), F.xxhash64(F.lit(1), "body").alias("b")))
    suffixes, copies, width = materialize(_ranked(lines, ["a", "b"]).distinct()), [], 1
    while True:
        later = suffixes.where(F.struct(*SUFFIX) > F.col("first"))
        copies.append((later if width >= min_lines else later.where(F.col("size") >= min_chars)).select(
            "doc_id", "version", F.col("line").alias("start"), (F.col("line") + width).alias("end"), "first"))
        if suffixes.isEmpty():
            break
        step = width if width >= min_lines else 1
        further = suffixes.select("doc_id", "version", (F.col("line") - step).alias("line"), F.col("size").alias("rest"),
                                  F.col("rank").alias("then"))
        longer = suffixes.drop("first").join(further, SUFFIX)
        suffixes = materialize(_ranked(longer.withColumn("size", F.col("own") + F.col("rest")), ["rank", "then"]))
        width += step
    in_order = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > F.col("reached"), F.lit(True)).cast("int")
    longest = F.max_by("first", F.struct(F.col("end") - F.col("start"), -F.col("start")))
    run = F.struct("start", "end", F.col("first.doc_id").alias("first_doc"), F.col("first.line").alias("first_line"))
    return (reduce(DataFrame.unionByName, copies).withColumn("reached", reached).withColumn("run", F.sum(begins).over(in_order))
            .groupBy("doc_id", "version", "run").agg(longest.alias("first"), F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("doc_id", "version").agg(F.array_sort(F.collect_list(run)).alias("runs")))


def remove_repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS,
                         runs: str = "runs") -> DataFrame:
    """``docs`` without the later copies of repeated line runs, with a column ``runs`` of the deleted ones; see :func:`repeated_runs`.

    Documents with nothing to delete keep their text unchanged and have null runs.
    From the others, blank lines go too.  A text that consists of copied runs alone
    becomes empty.  All columns are kept, but for one that has the name given by ``runs``.
    """
    # Written first, so that no task sorts runs and texts at the same time.
    found = materialize(repeated_runs(docs.select("doc_id", "text"), min_lines, min_chars))
    lines = F.filter(F.split("doc.text", "\n"), lambda x: F.trim(x) != "")
    # What is kept lies between the end of one run and the start of the next.
    kept = F.flatten(F.zip_with(F.concat(F.array(F.lit(0)), F.col("runs.end")), F.concat(F.col("runs.start"), F.array(F.size("lines"))),
                                lambda start, end: F.slice("lines", start + 1, end - start)))
    text = F.when(F.col("runs").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return (docs.select(F.struct(*docs.columns).alias("doc")).join(found, (F.col("doc.doc_id") == F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("version")), "left")
            .withColumn("lines", F.when(F.col("runs").isNotNull(), lines))
            .select(*[(text if c == "text" else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns if c != runs],
                    F.col("runs").alias(runs)))


def documents_without_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the line runs that an earlier document, or an earlier part of it, has."""
    docs = remove_repeated_runs(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("runs", F.lit(0), lambda n, r: n + r["end"] - r["start"])
    return docs.select("doc_id", F.coalesce(removed, F.lit(0)).alias("lines_removed"), "runs", "text")
