"""Periodic runs against a plain comparison of every text with itself, on small made-up texts."""

from __future__ import annotations

import random
import re

from martflow.llm.periodic_runs import LEAST_WORDS, collapse_runs


def _plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i - start >= period:
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((s, e - s, p) for (s, e), p in found.items() if e - s >= max(LEAST_WORDS, 2 * p))


def _made_up_texts():
    rng, out = random.Random(3), []
    for kind in range(240):
        few = rng.choice([1, 2, 3, 40])
        words = [str(rng.randrange(few)) for _ in range(rng.randrange(1, 90))]
        if kind % 4 == 1:
            words = words[:9] + words * 3
        elif kind % 4 == 2:  # long repeats of a text that is itself periodic
            words = (words[:3] * 30)[:rng.randrange(20, 80)] * 4
        elif kind % 4 == 3:
            words = words * 2 + words[::-1] * 2
        out.append(" ".join(words[rng.randrange(5):]))
    pair = ["0"], ["0", "1"]
    while len(pair[1]) < 400:
        pair = pair[1], pair[1] + pair[0]
    balanced = [str(bin(i).count("1") % 2) for i in range(500)]
    return [*out, " ".join(pair[1]), " ".join(balanced), None, "", " \n\t ", "one", "é ß " * 8, "  a\tb\n" * 9]


def test_all_runs_are_found_and_cut_to_their_first_period(spark):
    texts = dict(enumerate(_made_up_texts()))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, runs string, period int")
    rows = collapse_runs(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = _plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == runs
        assert (r.n_words, r.text) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))


def test_very_long_text_and_empty_table(spark):
    rng = random.Random(4)
    part = [str(rng.randrange(1000)) for _ in range(30_000)]
    docs = spark.createDataFrame([(1, " ".join(["start", *part, *part, *part])), (1, "a " * 50_000)], "doc_id long, text string")
    found = [[tuple(x) for x in r.runs] for r in collapse_runs(docs).collect()]
    assert (1, 90_000, 30_000) in found[0] and found[1] == [(0, 50_000, 1)]
    assert collapse_runs(docs.limit(0)).count() == 0
