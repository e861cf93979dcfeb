"""Language-model scores by deleted interpolation of word and word-pair frequencies.

The model mixes three estimates of the next word: its frequency after the word
before it, its frequency overall, and an equal share for every known word and one
unknown.  The weights depend on how often the word before has been seen, since
rare contexts say little.  They are learned by expectation-maximisation on deleted
counts: each training token is predicted from all other training tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.tally import pack, unpack, with_totals
from martflow.llm.words import WORD_BASE, Words, mix, slices
from martflow.session import materialize
from martflow.sources.tables import read_table

END = np.uint64(0x5851F42D4C957F2D)
STEPS = 4  # histogram cells per doubling of a frequency
NEVER = -(1 << 20)
ROUNDS = 200


def _tokens(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the tokens (each text's words, then one end), the pairs they close, and the texts' first tokens."""
    words = Words(texts, lower=True)
    n = len(words.first) - 1
    first = words.first + np.arange(n + 1)
    tokens = np.full(first[-1], END, np.uint64)
    tokens[np.arange(len(words)) + np.repeat(np.arange(n), np.diff(words.first))] = words.hashes()
    before = np.roll(tokens, 1)  # a text begins after the end of another
    return tokens, mix(before * np.uint64(WORD_BASE) + tokens, 3), first


def token_counts(docs: DataFrame) -> DataFrame:
    """Training counts of every token of ``docs`` (doc_id, text, learn) and of the pair it closes."""
    def keys(rows):
        tokens, pairs, first = _tokens(rows.column("text"))
        learn = np.repeat(rows.column("learn").to_numpy().astype(np.int64), np.diff(first))
        both = np.concatenate((tokens, pairs))
        return mix(both, 1), mix(both, 2), np.concatenate((learn, learn))

    def finish(rows, totals):
        _, _, first = _tokens(rows.column("text"))
        packed = [pa.array([pack(own) for own in np.split(part, first[1:-1])], pa.binary())
                  for part in np.split(totals, 2)]
        return pa.table([rows.column("doc_id"), rows.column("learn"), pa.array(np.diff(first)), *packed],
                        ["doc_id", "learn", "n_tokens", "words", "pairs"])

    return with_totals(docs, keys, finish,
                       "doc_id bigint, learn boolean, n_tokens bigint, words binary, pairs binary", width=6)


def _flat(rows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts of the tokens, of their pairs and of the tokens before them, and the texts' first tokens."""
    sizes = rows.column("n_tokens").to_pylist()
    word, pair = (np.concatenate([unpack(raw, n) for raw, n in zip(rows.column(c).to_pylist(), sizes)])
                  for c in ("words", "pairs"))
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    before = np.roll(word, 1)
    return word, pair, before, offsets


def _level(count: np.ndarray) -> np.ndarray:
    """The bucket of a context seen ``count`` times: one per doubling, 0 for never."""
    return np.frexp(count.astype(np.float64))[1]


def _cells(batches):
    for batch in batches:
        for rows in slices(batch, "words"):
            rows = rows.filter(rows.column("learn"))
            if not rows.num_rows:
                continue
            word, pair, before, _ = _flat(rows)
            with np.errstate(divide="ignore", invalid="ignore"):
                after = np.log2((pair - 1) / (before - 1))
                alone = np.log2(word - 1)
            cell = [np.where(np.isfinite(x), np.round(x * STEPS), NEVER).astype(np.int64) for x in (after, alone)]
            keys = (_level(before - 1).astype(np.int64) << 44) + ((cell[0] - NEVER) << 22) + (cell[1] - NEVER)
            found, at = np.unique(keys, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found >> 44), pa.array((found >> 22 & (1 << 22) - 1) + NEVER),
                 pa.array((found & (1 << 22) - 1) + NEVER), pa.array(np.bincount(at)),
                 pa.array(np.bincount(at, 1 / word))], ["level", "after", "alone", "n", "types"])


def learn_weights(counts: DataFrame) -> tuple[int, int, np.ndarray]:
    """Training tokens, distinct training tokens, and the mixture weights of each context bucket.

    All training tokens take part, summed up in a histogram over the context's
    bucket and the two frequencies in steps of a quarter doubling.  Its size
    depends on the range of the frequencies, not on the number of texts.
    """
    cells = (counts.select("learn", "n_tokens", "words", "pairs")
             .mapInArrow(_cells, "level bigint, after bigint, alone bigint, n bigint, types double")
             .groupBy("level", "after", "alone").agg(F.sum("n").alias("n"), F.sum("types").alias("types")).toPandas())
    n, types = int(cells["n"].sum()), round(cells["types"].sum())
    weights = np.tile([0.0, 0.5, 0.5], (65, 1))
    for level, own in cells.groupby("level"):
        seen = own["n"].to_numpy(float)
        p = np.stack([np.where(own["after"] == NEVER, 0, 2.0 ** (own["after"] / STEPS)),
                      np.where(own["alone"] == NEVER, 0, 2.0 ** (own["alone"] / STEPS) / max(n - 1, 1)),
                      np.full(len(own), 1 / (types + 1))], axis=1)
        w = np.full(3, 1 / 3)
        for _ in range(ROUNDS):
            share = p * w
            w = (seen[:, None] * share / share.sum(1, keepdims=True)).sum(0) / seen.sum()
        # Every token keeps some chance, whatever the training texts held.
        weights[level] = 0.999 * w + 0.001 * np.array([0, 0, 1])
    return n, types, weights


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text by a model learned from the rows where ``learn`` holds.

    ``docs`` has doc_id and text; other columns are ignored, a null text is empty,
    and an empty text consists of its end alone.  ``score`` is the model's log10
    probability of the whole text; ``base_score`` is that of add-one word
    frequencies.  With nothing to learn from, every token is unknown.
    """
    counts = materialize(token_counts(docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))))
    n, types, weights = learn_weights(counts)

    def score(batches):
        for batch in batches:
            for rows in slices(batch, "words"):
                word, pair, before, offsets = _flat(rows)
                w = weights[_level(before)]
                p = w[:, 0] * pair / np.maximum(before, 1) + w[:, 1] * word / max(n, 1) + w[:, 2] / (types + 1)
                sums = [np.add.reduceat(x, offsets[:-1]) for x in
                        (word > 0, np.log10((word + 1) / (n + types + 1)), np.log10(p))]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("learn"), pa.array(np.diff(offsets).astype(np.int64)),
                     pa.array(sums[0].astype(np.int64)), pa.array(np.full(len(rows), n)), pa.array(sums[1]),
                     pa.array(sums[2])],
                    ["doc_id", "learn", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counts.mapInArrow(score, "doc_id bigint, learn boolean, n_tokens bigint, n_known bigint, "
                                    "train_tokens bigint, base_score double, score double")


def fold(column: str, folds: int) -> Column:
    """A stable fold of a row, from the checksum of its id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by a model of the documents outside the third of seven folds."""
    scores = score_texts(read_table(spark, base_dir, "documents"), fold("doc_id", 7) != 2)
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
