"""Stretches of text in which the same words return again and again."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martflow.llm.words import Words, mix, slices

# Runs shorter than this many words are ignored.
LEAST_WORDS = 12
# Periods below this are found by comparing the text with itself, shifted.
DIRECT = 6
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _levels(values: np.ndarray) -> list[np.ndarray]:
    """Hashes of all windows of 1, 2, 4, ... values; a window that leaves the array equals no other."""
    levels, width = [values], 1
    while 2 * width <= len(values):
        pairs = mix(np.arange(len(values), dtype=np.uint64), 7)
        last = levels[-1]
        pairs[:-width] = mix(last[:-width] * np.uint64(0x9E3779B97F4A7C15) + last[width:], 5)
        levels.append(pairs)
        width *= 2
    return levels


def _extend(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches around ``at`` that keep ``period``, as start, end and period; only those of two periods or more."""
    left, right = at.copy(), at.copy()
    for k in range(len(levels) - 1, -1, -1):
        right += np.where(levels[k][right] == levels[k][right + period], 1 << k, 0)
        back = np.maximum(left - (1 << k), 0)
        left = np.where((left >= 1 << k) & (levels[k][back] == levels[k][back + period]), back, left)
    whole = right - left >= period
    return left[whole], (right + period)[whole], period[whole]


def _distinct(runs: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every stretch once, with its smallest period, in order of start."""
    start, end, period = (np.concatenate(x) for x in zip(*runs))
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return start[new], end[new], period[new]


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """For each position, the smallest of the ``width`` values from there on."""
    n = len(values)
    blocks = np.full((n // width + 2) * width, NEVER)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1:n + width - 1])


def _same_context(levels: list[np.ndarray], scale: int, runs: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods from 3 to 6 ``scale`` proposed by synchronising positions.

    A position is chosen if the smallest window hash of the ``scale`` + 1 windows from
    there on is the first or the last one.  So the choice depends on the next
    2 ``scale`` values alone, and repeated text has its positions at the same places.
    Windows of a period of a third of their length or less never count.
    """
    start, end, period = runs
    hashes = levels[scale.bit_length() - 1].copy()
    dense = (3 * period <= scale) & (end - start >= scale)
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, start[dense], 1)
    np.add.at(edges, end[dense] - scale + 1, -1)
    hashes[np.cumsum(edges[:-1]) > 0] = NEVER
    least = _least_ahead(hashes, scale + 1)
    later = np.append(hashes[scale:], np.full(scale, NEVER))
    chosen = np.flatnonzero((least != NEVER) & ((least == hashes) | (least == later)))
    context = levels[scale.bit_length()][chosen]
    order = np.argsort(context, kind="stable")
    chosen, context = chosen[order], context[order]
    at, periods = [], []
    for k in range(1, len(chosen)):
        apart = chosen[k:] - chosen[:-k]
        near = (context[k:] == context[:-k]) & (apart < 6 * scale)
        if not near.any():
            break
        near &= apart >= 3 * scale
        at.append(chosen[:-k][near])
        periods.append(apart[near])
    return np.concatenate([*at, np.zeros(0, np.int64)]), np.concatenate([*periods, np.zeros(0, np.int64)])


def _junctions(values: np.ndarray, scale: int, runs: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods from 3 to 6 ``scale`` where one highly periodic region passes into another.

    Such regions have no synchronising positions.  A run whose repeated part lies in
    them spans two touching regions of one small period.
    """
    start, end, period = runs
    dense = (3 * period <= scale) & (end - start >= 3 * scale)
    start, end, period = start[dense], end[dense], period[dense]
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    touch = np.flatnonzero((period[1:] == period[:-1]) & (start[1:] <= end[:-1]))
    periods = np.tile(np.arange(3 * scale, 6 * scale), len(touch))
    start, end, following = (np.repeat(x, 3 * scale, axis=0) for x in (start[touch], end[touch], np.stack([start, end], axis=1)[touch + 1]))
    at = np.maximum(start, following[:, 0] - periods)
    fits = at < np.minimum(end, following[:, 1] - periods)
    at, periods = at[fits], periods[fits]
    same = values[at] == values[at + periods]
    return at[same], periods[same]


def find_runs(values: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maximal stretches of two periods or more, as start, end and smallest period, in order of start.

    ``values`` holds sequences of at most ``longest`` values, with a value that occurs
    nowhere else before and after each.
    """
    levels, runs = _levels(values), []
    for period in range(1, DIRECT):
        same = np.concatenate(([False], values[:-period] == values[period:], [False]))
        start, end = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
        whole = end - start >= period
        runs.append((start[whole], end[whole] + period, np.full(whole.sum(), period)))
    found, scale = _distinct(runs), DIRECT // 3
    while 6 * scale <= longest:
        for at, period in (_same_context(levels, scale, found), _junctions(values, scale, found)):
            if len(at):
                runs.append(_extend(levels, at, period))
        found, scale = _distinct([found, *runs[DIRECT - 1:]]), 2 * scale
        del runs[DIRECT - 1:]
    return found


def _runs_of_texts(words: Words) -> tuple[np.ndarray, ...]:
    """Text number, start, length and period of every run of each text, in this order."""
    hashes, counts = words.hashes(), np.diff(words.first)
    out = [np.zeros((0, 4), np.int64)]
    # Texts of about equal length go together, as long ones need more scales.
    size_class = np.frexp(counts)[1] // 2
    for c in np.unique(size_class[counts >= LEAST_WORDS]):
        texts = np.flatnonzero((size_class == c) & (counts >= LEAST_WORDS))
        n = counts[texts]
        begin = np.cumsum(n + 1) - n  # one separator before each text and one at the end
        values = mix(np.arange(begin[-1] + n[-1] + 1, dtype=np.uint64), 9)
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        values[np.repeat(begin, n) + within] = hashes[np.repeat(words.first[texts], n) + within]
        start, end, period = find_runs(values, int(n.max()))
        keep = end - start >= np.maximum(LEAST_WORDS, 2 * period)
        start, end, period = start[keep], end[keep], period[keep]
        of = np.searchsorted(begin, start, side="right") - 1
        out.append(np.stack([texts[of], start - begin[of], end - start, period], axis=1))
    found = np.concatenate(out)
    return tuple(found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))].T)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find every periodic run of words, and keep only the first period of each.

    A run is a stretch of at least ``LEAST_WORDS`` words and two periods that repeats
    itself every ``period`` words and cannot be extended.  Words are hashed, and
    positions picked by the hashes of what follows them are compared at scales that
    double: two with an equal context propose their distance as a period, which is
    then extended to both sides.  Every text is handled whole, within one task, in
    time about proportional to its length times its logarithm.

    Returns one row per document: doc_id, n_words, ``runs`` (start, length and period
    in words, by start and then period) and ``text`` (the kept words joined by one
    space).  Null, empty and blank texts have no words and an empty text.  Repeated
    rows are handled one by one.  Other columns of ``docs`` are ignored.
    """
    def cut(batches):
        span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            for rows in slices(batch):
                words = Words(rows.column("text"))
                text, start, length, period = _runs_of_texts(words)
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, words.first[text] + start + period, 1)
                np.add.at(edges, words.first[text] + start + length, -1)
                kept = np.cumsum(edges[:-1]) == 0
                raw, texts = words.data.tobytes(), []
                changed = set(text.tolist())
                for i in range(len(rows)):
                    own = raw[words.rows[i]:words.rows[i + 1]].split()
                    if i in changed:
                        own = [own[k] for k in np.flatnonzero(kept[words.first[i]:words.first[i + 1]])]
                    texts.append(b" ".join(own))
                first = pa.array(np.searchsorted(text, np.arange(len(rows) + 1)), pa.int32())
                runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], fields=list(span))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.diff(words.first), pa.int64()), pa.ListArray.from_arrays(first, runs),
                     pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "text"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string")
