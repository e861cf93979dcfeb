"""Text quality by labelling every line with a linear-chain conditional random field."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.interpolation import fold
from martflow.llm.words import Words, slices
from martflow.sources.tables import read_table

TRAIN_DOCS = 4000
THRESHOLD = 0.3
# The fit cuts longer texts into sequences of this many lines, since its time grows with the longest one.
FIT_LINES = 200
# How many features a line has of its own.
OWN = 6
STEPS = 300

# Byte classes: upper-case letters, other letters, digits, and marks that prose rarely uses.
UPPER, LETTER, DIGIT, MARK = range(1, 5)
CLASS = np.zeros(256, np.uint8)
CLASS[97:123] = CLASS[128:] = LETTER
CLASS[65:91] = UPPER
CLASS[48:58] = DIGIT
CLASS[list(b"!#$%&*+/<=>@[]^_`{|}~\\")] = MARK


def line_features(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of the texts, each line's bytes, and each text's first line.

    A line's own features are shares of its letters, bytes or words; those of the
    lines before and after it follow, zero where there is none.
    """
    words = Words(texts, lower=False)
    data, rows = words.data, words.rows
    breaks = np.flatnonzero(data == 10) + 1
    # A text begins a line even where it is empty.
    starts = np.sort(np.concatenate((rows[:-1], breaks)), kind="stable")
    text = np.sort(np.concatenate((np.arange(len(rows) - 1), np.searchsorted(rows, breaks - 1, "right") - 1)), kind="stable")
    first = np.searchsorted(text, np.arange(len(rows)))
    ends = np.append(starts[1:], len(data))
    kind = CLASS[data]

    def count(found):
        return np.diff(np.concatenate(([0], np.cumsum(found, dtype=np.int64)))[np.append(starts, len(data))])

    upper, letter, digit, mark = (count(kind == k) for k in (UPPER, LETTER, DIGIT, MARK))
    hashes = words.hashes()
    again = np.zeros(len(hashes) + 1, np.int64)
    again[2:] = np.cumsum(hashes[1:] == hashes[:-1]) if len(hashes) > 1 else again[2:]
    edge = np.searchsorted(words.starts, np.append(starts, len(data)))
    n_words, repeats = np.diff(edge), np.diff(again[edge])
    size = ends - starts
    # Full from a quarter on: a few capitals or marks are normal, more hardly differ in meaning.
    shares = np.stack([upper / np.maximum(upper + letter, 1), mark / np.maximum(n_words, 1), digit / np.maximum(size, 1),
                       repeats / np.maximum(n_words, 1)], axis=1)
    own = np.hstack([np.minimum(4 * shares, 1), np.log1p(n_words)[:, None] / 5, (size > 1)[:, None]])
    return with_neighbours(own, first), size, first


def with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The lines' own features, those of the lines before and after in the same text, and a constant."""
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first[:-1]] = 0
    after[first[1:] - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1))])


def _step(m: np.ndarray, stay: float) -> np.ndarray:
    """Pass log-odds on to the neighbouring line, which has the same label with log-weight ``stay``."""
    return np.logaddexp(0, stay + m) - np.logaddexp(stay, m)


def marginals(odds: np.ndarray, first: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each line's log-odds of being good, and the chance that it is labelled as the line before.

    ``odds`` are the lines' own log-odds and ``first`` the sequences' beginnings.  All
    sequences advance together, longest first.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    running = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0))
    forward, backward, same = odds.astype(float), np.zeros(len(odds)), np.ones(len(odds))
    for t, n in enumerate(running[1:], 1):
        at = begin[:n] + t
        forward[at] += _step(forward[at - 1], stay)
    for t in range(len(running) - 1, 0, -1):
        at = begin[:running[t]] + t
        there = odds[at] + backward[at]
        backward[at - 1] = _step(there, stay)
        alike = stay + np.logaddexp(0, forward[at - 1] + there)
        same[at] = 1 / (1 + np.exp(np.minimum(np.logaddexp(forward[at - 1], there) - alike, 700)))
    return forward + backward, same


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))


def fit(texts: list[str], good: list[int]) -> tuple[np.ndarray, float]:
    """Fit the line model on whole texts; see :func:`fit_lines`."""
    x, _, first = line_features(pa.array(texts, pa.string()))
    return fit_lines(x, first, good)


def fit_lines(x: np.ndarray, first: np.ndarray, good: list[int]) -> tuple[np.ndarray, float]:
    """Feature weights and the log-weight of equal neighbours, by gradient ascent on the line labels' likelihood.

    ``x`` has the features of all lines and ``first`` each text's first line.  Every
    line of a text takes the text's label.  Long texts are cut into sequences of
    ``FIT_LINES``; all lines are kept, with their neighbours' features.
    """
    y = np.repeat(np.array(good, float), np.diff(first))
    first = np.concatenate([*(np.arange(a, b, FIT_LINES) for a, b in zip(first, first[1:])), first[-1:]])
    inner = np.ones(len(y), bool)
    inner[first[:-1]] = False
    w, mean, square = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, STEPS + 1):
        odds, same = marginals(x @ w[:-1], first, w[-1])
        slope = np.append(x.T @ (y - _chance(odds)), (1 - same[inner]).sum()) / max(len(y), 1) - 1e-4 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        w = w + 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCS) -> tuple[np.ndarray, float]:
    """Fit the line model on at most ``limit`` labelled documents of each quality, drawn by a hash of their ids.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad);
    null labels and null texts are left out.  Tasks turn the whole texts into line
    features, so only those reach the driver.
    """
    drawn = [labels.where(F.col("quality") == q).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id")
             .limit(limit // 2) for q in (0, 1)]

    def features(batches):
        for batch in batches:
            for rows in slices(batch):
                x, _, first = line_features(rows.column("text"))
                own = [x[a:b, :OWN].tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("quality"), pa.array(own, pa.binary())],
                                                 ["doc_id", "quality", "own"])

    rows = sorted(docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
                  .where("text is not null").select("doc_id", F.col("quality").cast("int").alias("quality"), "text")
                  .mapInArrow(features, "doc_id bigint, quality int, own binary").collect())
    own = np.frombuffer(b"".join(r.own for r in rows)).reshape(-1, OWN)
    first = np.cumsum([0, *(len(r.own) // (8 * OWN) for r in rows)])
    return fit_lines(with_neighbours(own, first), first, [r.quality for r in rows])


def score_quality(docs: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """Score every whole text from 0 (bad) to 1 (good): doc_id, n_lines, bad_lines, score.

    The score is the mean chance of the text's lines to be good, weighted by their
    length.  Null and empty texts are one empty line.  Other columns are ignored.
    """
    weights, stay = model

    def score(batches):
        for batch in batches:
            for rows in slices(batch):
                x, size, first = line_features(rows.column("text"))
                good = _chance(marginals(x @ weights, first, stay)[0])
                weight = size + 1.0
                total = [np.add.reduceat(v, first[:-1]) for v in (good * weight, weight, good < 0.5)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(first).astype(np.int64)), pa.array(total[2].astype(np.int64)),
                     pa.array(np.clip(total[0] / total[1], 0, 1))], ["doc_id", "n_lines", "bad_lines", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id bigint, n_lines bigint, bad_lines bigint, score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by a model of the labelled documents outside the first of five folds."""
    docs, labels = (read_table(spark, base_dir, t) for t in ("documents", "labels"))
    scores = score_quality(docs, train(docs, labels.where(fold("doc_id", 5) != 0)))
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "n_lines", "bad_lines")
