"""Groups of near-identical documents by shared word pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.components import connected_components
from martflow.llm.words import Words, mix, slices, windows
from martflow.session import materialize
from martflow.sources.tables import read_table

SIMILARITY = 80  # per cent
COORDINATES = 24
# Two sets that are just 80% alike agree in fewer coordinates 4 times in 100,000.
MATCHES = 11
# How many documents of a posting list stand in turn for its largest class.
LEADERS = 3
# Documents in crowded lists are posted again under so many groups of so many coordinates each.
# Two sets that are just 80% alike share none of these groups 5 times in a million.
GROUPS, GROUP_SIZE = 40, 6
# Bits of the parity sketch, which tells how many shingles two sets do not share.
PARITY_BITS = 2048
# A signature in brief: 9 bits of each coordinate in a lane of 10, six lanes to a long.
LANES, LANE_BITS = 6, 10
ONES = sum((2 ** (LANE_BITS - 1) - 1) << LANE_BITS * i for i in range(LANES))
TOPS = sum(2 ** (LANE_BITS - 1) << LANE_BITS * i for i in range(LANES))


def shingle_sets(texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word ``size``-grams of each text, ascending, and where each text's begin.

    A text with fewer words has its whole word sequence as its one shingle, and a
    text without words has none.
    """
    words = Words(texts, lower=True)
    hashes, fits = words.hashes(), words.fits(size)
    counts = np.diff(words.first)
    row = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    value = mix(windows(hashes, size)[fits], size)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = [mix(windows(hashes[words.first[i]:words.first[i + 1]], counts[i]), int(counts[i]))[0] for i in short]
        row, value = np.append(row, short), np.append(value, np.array(whole, np.uint64))
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return value[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Per document: n_shingles, ``same`` (equal for equal shingle sets), ``sig``, the set's smallest hash by each
    of several orders, ``brief``, a few bits of each of these packed together, and ``odd``, whose bits tell if an
    odd number of shingles fell on them.
    """
    def sign(batches):
        for batch in batches:
            for rows in slices(batch):
                value, first = shingle_sets(rows.column("text"), size)
                some = np.flatnonzero(np.diff(first))
                sig = np.zeros((len(rows), COORDINATES), np.int32)
                same = np.zeros((len(rows), 2), np.uint64)
                if len(some):
                    for k in range(COORDINATES):
                        least = np.minimum.reduceat(mix(value, k + 100), first[some])
                        sig[some, k] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    for k in range(2):
                        same[some, k] = np.add.reduceat(mix(value, k + 1), first[some])
                place = np.repeat(np.arange(len(rows)) * PARITY_BITS, np.diff(first)) + (
                    mix(value, 3) % np.uint64(PARITY_BITS)).astype(np.int64)
                odd = np.packbits(np.bincount(place, minlength=len(rows) * PARITY_BITS) % 2 == 1).view(np.int64)
                lanes = (sig & (2 ** (LANE_BITS - 1) - 1)).astype(np.int64).reshape(len(rows), -1, LANES)
                brief = (lanes << (LANE_BITS * np.arange(LANES))).sum(axis=2)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(first).astype(np.int64)),
                     pa.array([s.tobytes() for s in same], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * COORDINATES),
                                              pa.array(sig.ravel())),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * brief.shape[1]),
                                              pa.array(brief.ravel())),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * (PARITY_BITS // 64)),
                                              pa.array(odd))], ["doc_id", "n_shingles", "same", "sig", "brief", "odd"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, n_shingles bigint, same binary, sig array<int>, brief array<bigint>, odd array<bigint>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def cut(batches):
        for batch in batches:
            for rows in slices(batch):
                value, first = shingle_sets(rows.column("text"), size)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(first, pa.int32()),
                                                                     pa.array(value.view(np.int64)))],
                    ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, shingles array<bigint>")


def _grouped_posts(docs: DataFrame, size: int) -> DataFrame:
    """Per document with shingles: doc_id and ``posts``, one hash for each group of signature coordinates and its values."""
    def post(batches):
        for batch in batches:
            for rows in slices(batch):
                value, first = shingle_sets(rows.column("text"), size)
                some = np.flatnonzero(np.diff(first))
                if len(some):
                    posts = np.zeros((len(some), GROUPS), np.uint64)
                    for k in range(GROUPS * GROUP_SIZE):
                        least = np.minimum.reduceat(mix(value, k + 1000), first[some])
                        posts[:, k // GROUP_SIZE] = mix(posts[:, k // GROUP_SIZE] ^ least, k)
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("doc_id").take(pa.array(some)),
                         pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * GROUPS),
                                                  pa.array(posts.ravel().view(np.int64)))], ["doc_id", "posts"])

    return docs.select("doc_id", "text").mapInArrow(post, "doc_id bigint, posts array<bigint>")


def _mixed(listed: DataFrame, keys: list[str]) -> DataFrame:
    """The lists (by ``keys``) whose documents are of several classes, with the largest class of each."""
    return (listed.groupBy(*keys, "class").agg(F.count("*").alias("n"))
            .groupBy(*keys).agg(F.max(F.struct("n", "class"))["class"].alias("largest"), F.count("*").alias("classes"))
            .where("classes > 1").drop("classes"))


def _agree(a: str, b: str) -> Column:
    """Could the two signed sets be similar enough, by their sizes, signatures and parity sketches?

    Sets that are 80% alike differ in a ninth of their summed sizes.  So many shingles
    leave an odd number on ``mean`` of the sketch's bits; 5 standard deviations more
    are let through, but never more bits than shingles.  The cheap tests come first.  The sketch is compared by array
    functions, as its many words written out would make a method too long to compile.
    """
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    # Adding all ones to a lane that is not zero carries into its top bit.
    unlike = [F.bit_count((F.col(f"{a}.brief")[k].bitwiseXOR(F.col(f"{b}.brief")[k]) + F.lit(ONES)).bitwiseAND(F.lit(TOPS)))
              for k in range(COORDINATES // LANES)]
    odd = F.aggregate(F.zip_with(f"{a}.odd", f"{b}.odd", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                      lambda n, bits: n + bits)
    differ = (sizes[0] + sizes[1]) * ((100 - SIMILARITY) / (100 + SIMILARITY))
    m = float(PARITY_BITS)
    mean = m / 2 * (1 - F.pow(F.lit(1 - 2 / m), differ))
    variance = (m / 4 + m * (m - 1) / 4 * F.pow(F.lit(1 - 4 / m), differ)
                - m * m / 4 * F.pow(F.lit(1 - 2 / m), 2 * differ))
    return ((F.least(*sizes) * 100 >= F.greatest(*sizes) * SIMILARITY) & (sum(unlike[1:], unlike[0]) <= COORDINATES - MATCHES)
            & (odd <= F.least(differ + 1e-6, mean + 5 * F.sqrt(F.greatest(variance, F.lit(0.0))) + 2)))


def _confirm(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """The pairs (u, v) whose full shingle sets are similar enough."""
    pairs = materialize(pairs)
    needed = pairs.select(F.col("u").alias("doc_id")).unionByName(pairs.select(F.col("v").alias("doc_id"))).distinct()
    sets = materialize(_sets(docs.join(needed, "doc_id", "left_semi"), size))
    both = (pairs.join(sets.toDF("u", "u_set"), "u").join(sets.toDF("v", "v_set"), "v")
            .withColumn("both", F.size(F.array_intersect("u_set", "v_set"))))
    return both.where(F.col("both") * 100 >= (F.size("u_set") + F.size("v_set") - F.col("both")) * SIMILARITY
                      ).select("u", "v")


def _merge(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Join the classes (doc_id, class) that linked documents belong to; a class is named by its smallest doc_id."""
    between = (links.join(classes.toDF("u", "a"), "u").join(classes.toDF("v", "b"), "v").select("a", "b"))
    joined = connected_components(between).toDF("class", "all")
    return materialize(classes.join(joined, "class", "left").select("doc_id", F.coalesce("all", "class").alias("class")))


def near_copies(docs: DataFrame, size: int = 5) -> DataFrame:
    """Group documents whose sets of word ``size``-grams are alike to 80% or more, directly or through others.

    Every document gets a MinHash signature and is posted under its coordinate-value
    pairs.  Two sets with ``MATCHES`` equal coordinates of ``COORDINATES`` share one
    of the rarest ``COORDINATES - MATCHES + 1`` of either, so only those are posted
    and the frequent values are skipped.  Pairs that agree in enough coordinates are
    checked on their full sets.

    Big groups never turn into all their pairs.  Equal sets stand for one document.
    Then every document is compared with one document of its posting lists' largest
    classes, the one it meets most often, and what that links joins classes.  After
    ``LEADERS`` turns only documents are gone through that have enough coordinates in
    common with other classes.  A common passage makes their lists long, so these documents are posted
    again under groups of coordinates, which only much more similar sets share.  There,
    documents outside a list's largest class are compared with other classes.  Every
    other link lies within a class already.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the group.
    Null, empty and blank texts have no shingles and stay alone.  Rows that repeat a
    doc_id count as copies of one document.  Other columns are ignored.
    """
    signed = materialize(signatures(docs, size))
    filled = signed.where("n_shingles > 0")
    kinds = materialize(filled.groupBy("same").agg(F.min_by(F.struct("doc_id", "n_shingles", "sig", "brief", "odd"), "doc_id")
                                                   .alias("d")).select("same", "d.*"))
    posts = kinds.select("doc_id", F.posexplode("sig").alias("k", "value"))
    common = posts.groupBy("k", "value").agg(F.count("*").alias("n")).where("n > 1")
    rarest = F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "k", "value"))),
                     1, COORDINATES - MATCHES + 1)
    lists = materialize(posts.join(common, ["k", "value"], "left").groupBy("doc_id").agg(rarest.alias("posts"))
                        .select("doc_id", F.inline("posts")).where("n > 1").drop("n"))
    sign = kinds.select("doc_id", F.struct("n_shingles", "brief", "odd").alias("s"))

    classes = kinds.select("doc_id", F.col("doc_id").alias("class"))

    for turn in range(LEADERS):
        leaders = (lists.join(classes, "doc_id").groupBy("k", "value", "class")
                   .agg(F.count("*").alias("n"), F.min_by("doc_id", F.xxhash64("doc_id", F.lit(turn))).alias("v"))
                   .groupBy("k", "value").agg(F.max(F.struct("n", "class", "v")).alias("top"), F.count("*").alias("classes"))
                   .where("classes > 1").select("k", "value", F.col("top.class").alias("led"), F.col("top.v").alias("v")))
        leads = (lists.join(classes, "doc_id").join(leaders, ["k", "value"]).where("class <> led")
                 .groupBy(F.col("doc_id").alias("u"), "v").agg(F.count("*").alias("n"))
                 .groupBy("u").agg(F.max_by("v", F.struct("n", -F.col("v"))).alias("v"))
                 .join(sign.toDF("u", "us"), "u").join(sign.toDF("v", "vs"), "v").where(_agree("us", "vs"))
                 .select("u", "v"))
        classes = _merge(classes, _confirm(leads, docs, size))

    listed = posts.join(classes, "doc_id")
    crowded = (listed.join(_mixed(listed, ["k", "value"]), ["k", "value"]).groupBy("doc_id").agg(F.count("*").alias("n"))
               .where(F.col("n") >= MATCHES).select("doc_id"))
    # The posts are made where the texts are read: shuffling them takes a tenth of what whole texts take.
    posted = materialize(_grouped_posts(docs, size).join(crowded, "doc_id", "left_semi").join(classes, "doc_id")
                         .select("doc_id", F.explode("posts").alias("value"), "class"))
    open_ = materialize(posted.join(_mixed(posted, ["value"]), "value").join(sign, "doc_id"))
    a, b = open_.where("class <> largest").alias("a"), open_.alias("b")
    crossing = (a.join(b, (F.col("a.value") == F.col("b.value")) & (F.col("a.class") != F.col("b.class"))
                       & _agree("a.s", "b.s"))
                .select(F.col("a.doc_id").alias("u"), F.col("b.doc_id").alias("v")).distinct())
    classes = _merge(classes, _confirm(crossing, docs, size))

    groups = kinds.select("same", "doc_id").join(classes, "doc_id").select("same", F.col("class").alias("group"))
    return signed.select("doc_id", "n_shingles", "same").join(groups, "same", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id"))
        .alias("component_id"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-copy group of every document by word pairs, and whether it is the one to keep."""
    groups = near_copies(read_table(spark, base_dir, "documents"), size=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
