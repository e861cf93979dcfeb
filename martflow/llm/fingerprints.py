"""Fingerprints of texts by consistent weighted sampling of their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.operators.ranking import partition_count

SAMPLES = 96
# The words of a text are thrown at least this often in all, so that about 1 number in 3,000 is never hit.
THROWS = 8 * SAMPLES
BLANKS = " \t\n\x0b\f\r"


def dealt(docs: DataFrame) -> DataFrame:
    """``docs`` shuffled by doc_id into small parts, so that the word counts of a task stay in memory.

    Documents that are dealt already, and then only joined by doc_id, are not shuffled again.
    """
    return docs.repartition(4 * partition_count(docs), "doc_id")


def _bags(texts: DataFrame, columns: list[str]) -> DataFrame:
    """doc_id, ``side`` (the column's place), ``rounds``, ``word`` (its hash) and ``n``, how often the text has it.

    A text without words has one row, whose word is null.
    """
    words = [F.struct(F.lit(i).alias("side"), F.split(F.btrim(c, F.lit(BLANKS)), r"[\x20\x09-\x0D]+").alias("words"))
             for i, c in enumerate(columns)]
    rounds = F.floor(F.lit(THROWS - 1) / F.size("words")).cast("int") + 1
    return (texts.select("doc_id", F.inline(F.array(*words)))
            .select("doc_id", "side", rounds.alias("rounds"), F.explode("words").alias("word"))
            .groupBy("doc_id", "side", "rounds", F.when(F.col("word") != "", F.xxhash64("word")).alias("word"))
            .agg(F.count("*").cast("int").alias("n")))


def _numbers(found: Column) -> Column:
    """The array of ``SAMPLES`` numbers from those ``found``, each with its place in the bits above; the others are 0."""
    places = F.transform(found, lambda x: F.shiftright(x, 16))
    rest = F.array_except(F.sequence(F.lit(0).cast("bigint"), F.lit(SAMPLES - 1).cast("bigint")), places)
    return F.transform(F.sort_array(F.concat(found, F.transform(rest, lambda x: F.shiftleft(x, 16)))),
                       lambda x: x.bitwiseAND(F.lit(0xFFFF)))


def fingerprints(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Fingerprint the texts in ``columns`` of every document: doc_id and an array of ``SAMPLES`` 16-bit numbers each.

    A text is the bag of its words, weighted by how often they occur.  The expected
    share of equal numbers in two fingerprints is the generalised Jaccard likeness of
    the bags: summed smaller weights over summed larger ones.  Null, empty and blank
    texts have only zeros.  Texts of rows that repeat a doc_id are taken together.

    Every occurrence of a word (the first, the second, ...) is thrown at one of the
    numbers by its hash, and short texts are thrown for several rounds.  A number is
    drawn from the smallest hash of the first round that hits it.  So a word costs a
    few hashes, not one for every number.
    """
    texts = dealt(docs.select("doc_id", *[F.col(c).alias(f"t{i}") for i, c in enumerate(columns)])).groupBy("doc_id").agg(
        *[F.array_join(F.collect_list(f"t{i}"), " ").alias(f"t{i}") for i in range(len(columns))])
    throws = _bags(texts, [f"t{i}" for i in range(len(columns))]).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("n") * F.col("rounds") - 1)).alias("i"))
    turn = F.col("i") % F.col("rounds")
    thrown = throws.select("doc_id", "side", "word", turn.alias("turn"),
                           F.xxhash64("word", F.expr("int(i div rounds)"), turn).alias("hash"))
    # Earlier rounds come first, then smaller hashes; the last 16 bits are the number itself.
    value = F.shiftleft(F.col("turn").cast("bigint"), 46).bitwiseOR(F.shiftrightunsigned("hash", 18))
    drawn = (thrown.groupBy("doc_id", "side", F.pmod("hash", F.lit(SAMPLES)).alias("place"))
             .agg(F.min(F.when(F.col("word").isNotNull(), value).otherwise(0)).alias("value")))
    number = F.shiftleft("place", 16).bitwiseOR(F.col("value").bitwiseAND(F.lit(0xFFFF)))
    return drawn.groupBy("doc_id").agg(*[F.collect_list(F.when(F.col("side") == i, number)).alias(f"f{i}")
                                         for i in range(len(columns))]).select(
        "doc_id", *[_numbers(F.col(f"f{i}")).alias(c) for i, c in enumerate(columns)])


def likeness(a: Column, b: Column) -> Column:
    """The share of equal numbers in two fingerprints.

    Its standard error is about the root of ``p (1 - p) / SAMPLES`` for texts that are
    ``p`` alike: at most 0.051 with 96 samples.
    """
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / SAMPLES


def as_text(fingerprint: Column) -> Column:
    """The numbers of a fingerprint in hexadecimal, four digits each."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")
