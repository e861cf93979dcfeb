"""Finding benchmark items that leaked into a corpus, exactly or slightly changed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.words import Words, mix, slices, windows
from martflow.operators.ranking import row_number_within
from martflow.session import materialize
from martflow.sources.tables import read_table

SIMILARITY = 0.8
BLOCK = 5000
WALKS = 4
# Each walk's embeddings are compared in this many random pairs of places.
SAMPLES = 48
FILTER_BITS = 22
FOUND = "doc_id bigint, item_id bigint, edits bigint, start bigint, end bigint"


def embed(symbols: np.ndarray, walk: int) -> np.ndarray:
    """CGK embedding of rows of symbols (0 after a row's end) into rows three times as long.

    One place after another, the symbol under the pointer is written down, and a
    random bit, fixed by the place and the symbol, tells whether the pointer moves
    on.  Two walks over almost equal sequences fall into step again after an edit, so
    a small edit distance becomes a small Hamming distance.
    """
    n, length = symbols.shape
    padded = np.hstack([symbols, np.zeros((n, 1), np.uint64)])
    at, out, rows = np.zeros(n, np.int64), np.zeros((n, 3 * length), np.uint64), np.arange(n)
    for place in range(3 * length):
        out[:, place] = symbol = padded[rows, at]
        at = np.minimum(at + (mix(symbol, walk * 100_003 + place) & np.uint64(1)).astype(np.int64), length)
    return out


def bucket_keys(symbols: np.ndarray) -> np.ndarray:
    """The LSH buckets of rows of symbols: one per walk and sampled pair of places."""
    keys = []
    for walk in range(WALKS):
        out = embed(symbols, walk)
        # The end of a row is mostly padding, which tells nothing.
        places = np.random.default_rng(walk).integers(0, 2 * symbols.shape[1], (SAMPLES, 2))
        keys += [mix(out[:, a] * np.uint64(0x9E3779B97F4A7C15) + out[:, b], walk * SAMPLES + i)
                 for i, (a, b) in enumerate(places)]
    return np.stack(keys, axis=1)


def best_match(item: np.ndarray, region: np.ndarray) -> tuple[int, int, int]:
    """The stretch of ``region`` with the fewest word edits to ``item``: edits, start, end (first such end)."""
    cost, start = np.zeros(len(region) + 1, np.int64), np.arange(len(region) + 1)
    steps = np.arange(len(region) + 1)
    for word in item:
        change, drop = cost[:-1] + (region != word), cost + 1
        new, origin = drop.copy(), start.copy()
        better = change <= drop[1:]
        new[1:][better], origin[1:][better] = change[better], start[:-1][better]
        # Words added between: the least of new[j] + (i - j) over all j up to i.
        source = np.maximum.accumulate(np.where(new - steps == np.minimum.accumulate(new - steps), steps, 0))
        cost, start = new[source] + steps - source, origin[source]
    end = int(np.argmin(cost))
    return int(cost[end]), int(start[end]), end


class Index:
    """A block of benchmark items, prepared for searching texts.

    An item of ``n`` words may have ``n // 5`` edits.  Cut into one piece more than
    that, at least one piece stays whole, so a text is searched only around words that
    equal such a piece.
    """

    def __init__(self, items: list[tuple[int, str]]):
        words = Words(pa.array([text or "" for _, text in items], pa.string()), lower=True)
        hashes = words.hashes()
        self.ids = [i for i, _ in items]
        self.items = [hashes[a:b] for a, b in zip(words.first, words.first[1:])]
        self.edits = [int(len(w) * (1 - SIMILARITY) + 1e-9) for w in self.items]
        self.pieces: dict[int, tuple] = {}
        found: dict[int, list] = {}
        for i, (own, k) in enumerate(zip(self.items, self.edits)):
            if len(own):
                size = len(own) // (k + 1)
                at = np.arange(k + 1) * size
                found.setdefault(size, []).append((windows(own, size)[at], np.full(k + 1, i), at))
        for size, parts in found.items():
            value, item, at = (np.concatenate(p) for p in zip(*parts))
            order = np.argsort(value, kind="stable")
            quick = np.zeros(1 << FILTER_BITS, bool)
            quick[value >> np.uint64(64 - FILTER_BITS)] = True
            self.pieces[size] = value[order], item[order], at[order], quick
        self.buckets = [bucket_keys(own[None])[0] if len(own) else None for own in self.items]

    def search(self, texts) -> list[tuple[int, int, int, int, int]]:
        """Row, item id, edits, first word and end word of the best match of each item in each text."""
        words = Words(texts, lower=True)
        hashes, aligned = words.hashes(), []
        for size, (value, item, offset, quick) in self.pieces.items():
            grams = windows(hashes, size)
            at = np.flatnonzero(quick[grams >> np.uint64(64 - FILTER_BITS)])
            left, right = np.searchsorted(value, grams[at]), np.searchsorted(value, grams[at], "right")
            n = right - left
            which = np.repeat(left, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            begin = np.repeat(at, n)
            row = np.searchsorted(words.first, begin, "right") - 1
            inside = begin + size <= words.first[row + 1]
            aligned.append(np.stack([row, item[which], begin - offset[which]], axis=1)[inside])
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for row, item, start in self._alike(hashes, words.first, np.concatenate(aligned)) if aligned else []:
            own, k, (low, high) = self.items[item], self.edits[item], words.first[row:row + 2].tolist()
            if best.get((row, item), (1,))[0] == 0:
                continue
            region = max(start - k, low)
            edits, a, b = best_match(own, hashes[region:min(start + len(own) + k, high)])
            found = (edits, region + a - low, region + b - low)
            if edits <= k and found < best.get((row, item), (k + 1,)):
                best[row, item] = found
        return [(row, self.ids[item], *found) for (row, item), found in best.items()]


    def _alike(self, hashes: np.ndarray, first: np.ndarray, aligned: np.ndarray) -> list[list[int]]:
        """The rows (text, item, start) of ``aligned`` whose item-sized window shares a bucket with the item."""
        aligned = np.unique(aligned, axis=0)
        lengths, alike = np.array([len(own) for own in self.items])[aligned[:, 1]], np.zeros(len(aligned), bool)
        for length in np.unique(lengths):
            for at in np.array_split(np.flatnonzero(lengths == length), 1 + (lengths == length).sum() // 5000):
                row, item, start = aligned[at].T
                place = start[:, None] + np.arange(length)
                inside = (place >= first[row][:, None]) & (place < first[row + 1][:, None])
                window = np.where(inside, hashes[np.where(inside, place, 0)], np.uint64(0))
                alike[at] = (bucket_keys(window) == np.stack([self.buckets[i] for i in item])).any(axis=1)
        return aligned[alike].tolist()


def _find_block(docs: DataFrame, block: list[tuple[int, str]]) -> DataFrame:
    """The items of one block found in each text; see :func:`find_leaks`."""

    def search(batches):
        index = Index(block)
        for batch in batches:
            for rows in slices(batch):
                hits = index.search(rows.column("text"))
                row, *rest = np.array(hits, np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array(row)), *map(pa.array, rest)],
                                                 ["doc_id", "item_id", "edits", "start", "end"])

    return docs.select("doc_id", "text").mapInArrow(search, FOUND)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items found in each text: doc_id, item_id, edits, start, end (words from 0, end exclusive).

    A stretch of text counts if word edits turn it into the item and they are at most
    a fifth of the item's words; capitals do not matter.  Windows of the item's size are
    embedded so that edits become unequal places, and hashed by random places.  Windows
    that share a bucket with the item are confirmed by their exact edit distance.

    The items are the queries: they go to every task in blocks of ``BLOCK``, and one more
    pass over the texts is made for each further block.  Each block's finds are written
    before the next block is fetched, so the driver holds one block at a time.  Null and
    empty items and texts match nothing.  Equal items are all reported.  Other columns
    are ignored.
    """
    items = materialize(row_number_within(benchmark.select("item_id", "text").where("text is not null"), [],
                                          [F.col("item_id"), F.col("text")], "place"))
    found = docs.sparkSession.createDataFrame([], FOUND)
    for begin in range(0, items.agg(F.max("place")).first()[0] or 0, BLOCK):
        block = items.where(F.col("place").between(begin + 1, begin + BLOCK)).select("item_id", "text")
        found = found.unionByName(materialize(_find_block(docs, [tuple(r) for r in block.collect()])))
    return found


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
