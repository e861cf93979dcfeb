"""SimHash groups against plain bit counting and a comparison of all pairs, on made-up texts and fingerprints."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from martflow.llm.simhash import close_fingerprints, simhash_groups


def _components(prints):
    group = {i: i for i in prints}
    for a in prints:
        for b in prints:
            if a < b and bin(prints[a] ^ prints[b]).count("1") <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    size = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + size]).encode(), 42) for i in range(len(words) - size + 1)] if size else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(8)
    long = [f"w{rng.randrange(99)}" for _ in range(3000)]
    texts = [" ".join(long), " ".join(long[:-1]), " ".join(long[1:]).upper(), None, "", " \n\t", "ÄÖ", "äö", "one two", "one\ttwo", "a b c d"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts, 7)], "doc_id long, text string, fingerprint int")
    prints = {i: _plain(t) for i, t in enumerate(texts, 7)}
    group = _components(prints)
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_groups(docs).collect()}
    assert found == {i: (prints[i], group[i]) for i in prints}
    assert simhash_groups(docs.limit(0)).count() == 0


def test_spark_hashes_alike(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("ä b c"))).first()[0] % 2**64 == xxhash.xxh64_intdigest("ä b c", 42)


def test_crowded_lists_lose_no_link(spark):
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(100)}
    centre = rng.getrandbits(64)
    for _ in range(400):  # many fingerprints around one, some in chains
        x = centre
        for _ in range(rng.randrange(7)):
            x ^= 1 << rng.randrange(64)
        prints.add(x)
    signed = {x - (x >> 63 << 64): x for x in prints}
    rows = close_fingerprints(spark.createDataFrame([(x,) for x in signed], "fingerprint long")).collect()
    assert all(bin(signed[r.a] ^ signed[r.b]).count("1") <= 2 for r in rows)
    wanted, group = _components(signed), {x: x for x in signed}
    for r in rows:
        low, high = sorted((group[r.a], group[r.b]))
        group = {k: low if v == high else v for k, v in group.items()}
    assert group == wanted
