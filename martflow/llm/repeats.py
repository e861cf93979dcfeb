"""Removal of word passages that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.tally import with_totals
from martflow.llm.words import BYTE_BASE, Words, mix, windows
from martflow.sources.tables import read_table

WINDOW = 35


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Delete every word that lies in a window of ``window`` words occurring elsewhere in the corpus too.

    All copies go, the first included; windows are judged on the input text.  Every
    window gets a Rabin-Karp hash, Spark counts the hashes over the whole corpus,
    and repeated windows merge into maximal intervals.  Returns one row per
    document: doc_id, n_words, n_removed, ``removed`` (the intervals as first word
    and end word, from 0) and ``text`` (the kept words joined by one space).  Null,
    empty and short texts have no window and keep all their words.  Repeated rows
    count as repeated texts.  Other columns of ``docs`` are ignored.
    """
    def keys(rows):
        words = Words(rows.column("text"))
        hashes, fits = words.hashes(), words.fits(window)
        return (mix(windows(hashes, window, BYTE_BASE)[fits], 1), windows(hashes, window)[fits],
                np.ones(int(fits.sum()), np.int64))

    def finish(rows, totals):
        words = Words(rows.column("text"))
        fits = words.fits(window)
        at = np.flatnonzero(fits)[totals > 1]
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, at, 1)
        np.add.at(edges, at + window, -1)
        gone = np.cumsum(edges[:-1]) > 0
        count = np.diff(np.concatenate(([0], np.cumsum(gone)))[words.first])
        texts, spans, raw = [], [], words.data.tobytes()
        for i, removed in enumerate(count.tolist()):
            own, pairs = raw[words.rows[i]:words.rows[i + 1]].split(), []
            if removed:
                inside = gone[words.first[i]:words.first[i + 1]]
                pairs = np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2).tolist()
                for start, end in reversed(pairs):
                    del own[start:end]
            texts.append(b" ".join(own))
            spans.append([{"start": start, "end": end} for start, end in pairs])
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.table({"doc_id": rows.column("doc_id"), "n_words": pa.array(np.diff(words.first), pa.int64()),
                         "n_removed": pa.array(count, pa.int64()), "removed": pa.array(spans, span),
                         "text": pa.array(texts, pa.binary()).cast(pa.string())})

    return with_totals(docs.select("doc_id", "text"), keys, finish,
                       "doc_id bigint, n_words bigint, n_removed bigint, "
                       "removed array<struct<start: bigint, end: bigint>>, text string", width=7)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's word count, words removed as repeated passages, and digest of the kept words."""
    kept = remove_repeats(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")
