"""Groups of documents whose SimHash fingerprints differ in few bits."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.components import connected_components
from martflow.llm.words import LOWER
from martflow.session import materialize
from martflow.sources.tables import read_table

SHINGLE = 3
SEED = 42
# Fingerprints are linked up to so many differing bits.
DISTANCE = 2
BLOCKS = 5
# Hashes counted at a time, which bounds the memory that a long text takes.
TOGETHER = 1 << 16


def _fingerprint(text: bytes, size: int) -> int:
    words = text.translate(LOWER.tobytes()).split()
    shingles = zip(*(words[i:] for i in range(min(size, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), TOGETHER):
        ones += np.unpackbits(hashes[i:i + TOGETHER].view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """doc_id and the 64-bit SimHash of each text's word ``size``-grams, as a signed number.

    A bit is one if it is set in more than half of the hashes, repeats included.  A text
    with fewer words has its whole word sequence as its one shingle; null, empty and
    blank texts have fingerprint 0.
    """
    def sign(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([_fingerprint(t.as_py() or b"", size) for t in texts], pa.int64())],
                ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id bigint, fingerprint bigint")


def _masks() -> list[int]:
    """The bits of every choice of ``BLOCKS - DISTANCE`` blocks, as signed numbers."""
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(blocks, BLOCKS - DISTANCE)]


def close_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between fingerprints of at most ``DISTANCE`` (2) differing bits that connect all such pairs.

    The bits fall into blocks.  Two differing bits touch two blocks at most, so close
    fingerprints share the others; they are joined on every choice of these, and their
    distance is checked.  A fingerprint in a crowded list is posted under itself and
    the 64 fingerprints one bit away instead: two of them meet there exactly if they
    are at most two bits apart, and each is linked to the smallest one it meets.  So
    the work grows with the number of fingerprints, not with the square of a list's length.
    """
    posts = materialize(distinct.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in _masks()])).alias("k", "value")))
    lists = posts.groupBy("k", "value").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(posts.join(lists, ["k", "value"]))
    a, b = (shared.where("n <= 65").alias(x) for x in "ab")
    pairs = a.join(b, (F.col("a.k") == F.col("b.k")) & (F.col("a.value") == F.col("b.value"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                   & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= DISTANCE)
                   ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    around = [0, *(1 << i for i in range(63)), -(1 << 63)]
    met = shared.where("n > 65").select("fingerprint").distinct().select("fingerprint", F.explode(F.array(
        *[F.col("fingerprint").bitwiseXOR(F.lit(bit)) for bit in around])).alias("centre"))
    crowded = (met.groupBy("centre").agg(F.min("fingerprint").alias("a"), F.collect_list("fingerprint").alias("b"))
               .select("a", F.explode("b").alias("b")).where("a <> b"))
    return pairs.unionByName(crowded).distinct()


def simhash_groups(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Group documents whose fingerprints differ in at most two bits, directly or through others.

    Returns doc_id, fingerprint and component_id, the smallest doc_id of the group.
    Texts without words have fingerprint 0 and are linked like any other.  Rows that
    repeat a doc_id are returned as often, each with its own text's group.  Other
    columns are ignored.
    """
    signed = materialize(fingerprints(docs, size))
    kinds = materialize(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    links = (close_fingerprints(kinds.select("fingerprint")).join(kinds.toDF("a", "u"), "a").join(kinds.toDF("b", "v"), "b")
             .select("u", "v"))
    groups = (kinds.join(connected_components(links).toDF("first", "component"), "first", "left")
              .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return signed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, in hexadecimal, and its group."""
    groups = simhash_groups(read_table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
