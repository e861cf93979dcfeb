"""Corpus-wide counts of the word sequences of every document, brought back to the documents.

Counting every n-gram of a corpus as one row each would shuffle many times the
size of the text.  Here documents are dealt into chunks of a few megabytes.  A
chunk counts its own keys first and sends each counting task one packed array.
That task adds up the arrays of all chunks and answers each with the corpus
totals of exactly the keys it sent.  The answers meet the chunk's texts again, so
a frequent key costs one entry per chunk, not one per occurrence, and no task
ever holds more than a chunk or one share of the keys.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20
SHARE_BYTES = 8 << 20

Keys = tuple[np.ndarray, np.ndarray, np.ndarray]


def _grouped(keys: Keys, shares: int, width: int):
    """Distinct keys of a chunk by share: order of the rows, start of each distinct key, its share and value."""
    spread, value, _ = keys
    share = (spread % np.uint64(shares)).astype(np.uint32)
    value = value & np.uint64((1 << 8 * width) - 1)
    order = np.lexsort((value, share))
    share, value = share[order], value[order]
    new = np.ones(len(order), bool)
    new[1:] = (share[1:] != share[:-1]) | (value[1:] != value[:-1])
    starts = np.flatnonzero(new)
    return order, starts, share[starts], value[starts], new


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs, all lowest bytes first, which compresses well."""
    if not len(numbers):
        return b""
    kind = np.min_scalar_type(int(numbers.max()))
    return numbers.astype(kind).view(np.uint8).reshape(len(numbers), kind.itemsize).T.tobytes()


def unpack(raw: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.int64)
    return np.frombuffer(raw, np.uint8).reshape(-1, n).T.copy().view(f"<u{len(raw) // n}").ravel().astype(np.int64)


def with_totals(docs: DataFrame, keys: Callable[[pa.Table], Keys],
                finish: Callable[[pa.Table, np.ndarray], pa.Table], schema: str, width: int = 8) -> DataFrame:
    """Apply ``finish(rows, totals)`` to chunks of ``docs``, where totals are corpus-wide counts of the rows' keys.

    ``docs`` has doc_id and text.  ``keys(rows)`` returns three arrays of equal
    length: a hash that deals keys to counting tasks, an independent hash that
    tells keys apart there (its lowest ``width`` bytes are used), and the weight
    of each occurrence.  Equal texts must give equal keys.  Two different keys are
    taken for one with a chance of about a million to ``256 ** width``, at any
    corpus size, since a counting task's share does not grow.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, shares = 1 + size // CHUNK_BYTES, 1 + size // SHARE_BYTES
    dealt = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)))

    def send(rows: pa.Table) -> pa.Table:
        found = keys(rows)
        out = {"chunk": [], "share": [], "keys": [], "n": []}
        if len(found[0]):
            order, starts, share, value, _ = _grouped(found, shares, width)
            n = np.add.reduceat(found[2][order], starts)
            raw = value.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
            to, cuts = np.unique(share, return_index=True)
            for s, a, b in zip(to.tolist(), cuts, [*cuts[1:], len(share)]):
                out["share"].append(s)
                out["keys"].append(raw[a:b].T.tobytes())
                out["n"].append(pack(n[a:b]))
            out["chunk"] = [rows.column("chunk")[0].as_py()] * len(to)
        return pa.table(out, schema=pa.schema([("chunk", pa.int64()), ("share", pa.int64()),
                                               ("keys", pa.binary()), ("n", pa.binary())]))

    def total(sent: pa.Table) -> pa.Table:
        raws = sent.column("keys").to_pylist()
        lengths = [len(r) // width for r in raws]
        value = np.zeros((sum(lengths), 8), np.uint8)
        value[:, :width] = np.concatenate([np.frombuffer(r, np.uint8).reshape(width, -1).T for r in raws])
        value = value.view("<u8").ravel()
        n = np.concatenate([unpack(r, k) for r, k in zip(sent.column("n").to_pylist(), lengths)])
        order = np.argsort(value)
        ranked = value[order]
        starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
        sums = np.add.reduceat(n[order], starts)
        n[order] = np.repeat(sums, np.diff([*starts, len(n)]))
        answers = [pack(part) for part in np.split(n, np.cumsum(lengths)[:-1])]
        return pa.table({"chunk": sent.column("chunk"), "share": sent.column("share"),
                         "n_keys": pa.array(lengths, pa.int64()), "totals": pa.array(answers, pa.binary())})

    def meet(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = keys(rows)
        totals = np.zeros(len(found[0]), np.int64)
        if len(totals):
            order, _, _, _, new = _grouped(found, shares, width)
            answers = answers.sort_by("share")
            sums = np.concatenate([unpack(r, k) for r, k in zip(answers.column("totals").to_pylist(),
                                                                 answers.column("n_keys").to_pylist())])
            totals[order] = sums[np.cumsum(new) - 1]
        return finish(rows, totals)

    answers = (dealt.groupBy("chunk").applyInArrow(send, "chunk bigint, share bigint, keys binary, n binary")
               .groupBy("share").applyInArrow(total, "chunk bigint, share bigint, n_keys bigint, totals binary"))
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(meet, schema)
