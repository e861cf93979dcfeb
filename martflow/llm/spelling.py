"""Spelling variants: words of a corpus that differ by one letter, grouped under the most frequent form."""

from __future__ import annotations

import re
import string
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.words import WORD_BASE, mix
from martflow.session import materialize

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_COUNT = 3
# A form must be so many times as frequent as its variant.
RATIO = 2
# Words that a task counts before it passes the counts on.
TOGETHER = 500_000
# Numbers of 64 bits that tell which endings a part of the trie may hold.
MASKS = 4


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each word of Latin letters occurs in the texts, A-Z lower-cased.

    Words of fewer than ``LEAST_LETTERS`` letters or ``LEAST_COUNT`` occurrences are left
    out.  Tasks count their own texts first, and pass the counts on whenever they hold
    ``TOGETHER`` words.
    """
    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(LETTERS.findall(text.as_py() or ""))
                if len(counts) >= TOGETHER:
                    yield tally(counts)
                    counts.clear()
        yield tally(counts)

    def tally(counts):
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["run", "n"])

    runs = docs.select("text").mapInArrow(count, "run string, n bigint").where(F.char_length("run") >= LEAST_LETTERS)
    return (runs.groupBy("run").agg(F.sum("n").alias("n"))
            .groupBy(F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word"))
            .agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def _spelled(words: DataFrame) -> DataFrame:
    """Every word forwards and backwards: ``word``, ``text``, ``half``, ``leaf`` and ``path``.

    The path lists a text's prefixes as nodes of a trie, each with its depth, a hash
    and the letter that follows, 0 at the end; ``leaf`` is its last node.  An edit in
    the second half of a text leaves the first ``half`` letters as they are.
    """
    def spell(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.column("word").slice(at, 1000).to_pylist()
                for seed, texts in enumerate((some, [w[::-1] for w in some])):
                    # A blank after each word stands for its end.
                    letters = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32).astype(np.uint64)
                    n = np.array([len(w) + 1 for w in texts])
                    first = np.cumsum(n) - n
                    depth = np.arange(len(letters)) - np.repeat(first, n)
                    powers = np.full(n.max(), WORD_BASE, np.uint64)
                    powers[0] = 1
                    sums = np.cumsum(np.append(np.uint64(0), mix(letters) * np.cumprod(powers)[depth]))[:-1]
                    node = mix(sums - np.repeat(sums[first], n) + depth.astype(np.uint64), seed).view(np.int64)
                    steps = pa.StructArray.from_arrays(
                        [pa.array(depth, pa.int32()), pa.array(node), pa.array(np.where(letters == 32, 0, letters), pa.int32())],
                        ["depth", "node", "letter"])
                    half = (n - 1) // 2 if seed == 0 else n // 2
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(some), pa.array(texts), pa.array(half, pa.int32()), pa.array(node[first + n - 1]),
                         pa.ListArray.from_arrays(pa.array(np.append(first, len(letters)), pa.int32()), steps)],
                        ["word", "text", "half", "leaf", "path"])

    return words.select("word").mapInArrow(
        spell, "word string, text string, half int, leaf bigint, path array<struct<depth: int, node: bigint, letter: int>>")


def _routes(words: DataFrame) -> DataFrame:
    """The spelled words with their ``stops``: the trie's root and the nodes where words part or end, by depth."""
    spelled = materialize(_spelled(words))
    prefixes = spelled.select("leaf", F.inline("path"))
    forks = prefixes.groupBy("node").agg((F.min("letter") < F.max("letter")).alias("fork")).where("fork")
    stops = (prefixes.join(forks, "node", "left").where("fork or letter = 0 or depth = 0")
             .groupBy("leaf").agg(F.array_sort(F.collect_list(F.struct("depth", "node"))).alias("stops")))
    return materialize(spelled.drop("path").join(stops, "leaf"))


def _slot(ending: Column) -> tuple[Column, Column]:
    """The place of an ending in a node's masks: which mask, and the bit in it."""
    h = F.xxhash64(ending)
    return F.pmod(h, F.lit(MASKS)), F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(h, 58).cast("int"))


def _edges(routes: DataFrame) -> DataFrame:
    """The trie as a table of edges: from ``node`` to ``child`` by the letters of ``label``.

    The columns m0, m1, ... have a bit for the ending of every word below the child.
    """
    steps = F.transform(F.slice("stops", 2, F.size("stops") - 1), lambda to, i: F.struct(
        F.col("stops")[i]["node"].alias("node"), to["node"].alias("child"),
        F.substring("text", F.col("stops")[i]["depth"] + 1, to["depth"] - F.col("stops")[i]["depth"]).alias("label"),
        F.substring("text", to["depth"] + 1, F.char_length("text")).alias("ending")))
    mask, bit = _slot(F.col("ending"))
    return (routes.select(F.inline(steps)).withColumn("mask", mask).withColumn("bit", bit).groupBy("node", "child", "label")
            .agg(*[F.coalesce(F.bit_or(F.when(F.col("mask") == k, F.col("bit"))), F.lit(0)).alias(f"m{k}") for k in range(MASKS)]))


def _moves() -> Column:
    """Where a search state can go along an edge: the letters match, or one is replaced or added if none was so far.

    An edited text must end like a word below the edge, so most dead ends are left out here.
    """
    width = F.char_length("label")

    def move(letters: Column, edits: int, fits: Column) -> Column:
        ahead = F.substring("text", F.col("position") + 1, letters)
        mask, bit = _slot(F.substring("text", F.col("position") + 1 + letters, F.char_length("text")))
        held = reduce(lambda other, k: F.when(mask == k, F.col(f"m{k}")).otherwise(other), range(1, MASKS), F.col("m0"))
        ends = held.bitwiseAND(bit) != 0
        same = ahead == F.col("label") if edits == 0 else F.levenshtein(ahead, "label", 1) == 1
        return F.when(fits & (F.char_length(ahead) == letters) & (ends if edits else (F.col("edits") == 0) | ends) & same,
                      F.struct((F.col("position") + letters).alias("position"), F.col("child").alias("node"),
                               (F.col("edits") + edits).alias("edits")))

    unedited = F.col("edits") == 0
    return F.inline(F.array(move(width, 0, F.lit(True)), move(width, 1, unedited), move(width - 1, 1, unedited)))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` of the given words that differ by one inserted, deleted or replaced letter.

    The words form a trie, kept as a table of edges.  Search states (word, position,
    node, edits) are joined with it level by level, until none is left; states that
    reach the end of another word with one edit are pairs.  A second trie holds the
    words backwards: each word is searched in both, from its middle on, so that no
    search branches out near the root, where all words meet.  Only added and replaced
    letters are searched; a deleted one is an added one seen from the other word.
    """
    routes = _routes(words)
    edges = _edges(routes)
    # An edited text can only follow the edge of its next letter, any other text each edge.
    edges = materialize(edges.withColumn("next", F.explode(F.array(F.lit(""), F.substring("label", 1, 1)))))
    start = F.element_at(F.filter("stops", lambda s: s["depth"] <= F.col("half")), -1)
    back = F.col("text") != F.col("word")  # a word that reads the same backwards needs no turning
    states = routes.select("text", back.alias("back"), start["depth"].alias("position"), start["node"].alias("node"), F.lit(0).alias("edits"))
    ended = []
    while True:
        following = F.when(F.col("edits") == 0, "").otherwise(F.substring("text", F.col("position") + 1, 1))
        open_ = states.where((F.col("edits") == 0) | (F.col("position") < F.char_length("text"))).withColumn("next", following)
        states = materialize(open_.join(edges, ["node", "next"]).select("text", "back", _moves()).where("node is not null"))
        if states.isEmpty():
            break
        ended.append(states.where((F.col("edits") == 1) & (F.col("position") == F.char_length("text"))).select(
            F.when(F.col("back"), F.reverse("text")).otherwise(F.col("text")).alias("word"), "node"))
    if not ended:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = (reduce(DataFrame.unionByName, ended).join(routes.select(F.col("leaf").alias("node"), F.col("word").alias("near")), "node")
             .where(F.levenshtein("word", "near", 1) == 1))
    return pairs.select("word", "near").unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that each word leads to; every round doubles the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.join(roots.toDF("root", "next"), "root")
        if further.isEmpty():
            return roots
        roots = materialize(roots.join(roots.toDF("root", "next"), "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Count the words of all texts and lead each rarer spelling to its usual form.

    Two words are near if they differ by one letter.  A word's form is its most frequent
    near word, the first in code-point order among equals, if that is at least ``RATIO``
    times as frequent.  Returns one row per word: ``word``, ``n``, ``n_near`` (how many
    words are near), ``form`` and ``form_n`` (null if it has none) and ``root``, where
    following the forms ends, the word itself if it has none.  Null and empty texts
    have no words; repeated rows count as often.  Other columns are ignored.
    """
    words = materialize(word_counts(docs))
    best = (near_words(words).join(words.toDF("near", "near_n"), "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")))
    usual = -F.col("best.less") >= RATIO * F.col("n")
    found = materialize(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")))
    return (found.join(_follow(found.where("form is not null")), "word", "left")
            .withColumn("root", F.coalesce("root", "word")))
