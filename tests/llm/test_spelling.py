"""Spelling variants against a comparison of all words, on made-up words."""

from __future__ import annotations

import collections
import random
import re

from martflow.llm.spelling import near_words, spelling_variants


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _expected(texts):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = collections.Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [x for x in counts if _near(w, x)] for w in counts}
    best = {w: min(x, key=lambda y: (-counts[y], y)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if counts[x] >= 2 * counts[w]}
    out = {}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out[w] = (n, len(near[w]), form.get(w), counts.get(form.get(w)), root)
    return out


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(2)
    texts = [None, "", " 12 ", "Éclair éclair Éclair éclair éclair Éclair éclai éclai éclai"]
    for _ in range(500):
        word = "".join(rng.choice("abÀ") for _ in range(rng.randrange(4, 9)))
        texts.append(" ".join([rng.choice((word, word.upper()))] * rng.choice((1, 3, 4, 9, 20, 50))))
    texts += ["aaaaaaaaaa-aaaaaaaaaaa+aaaaaaaaaaaa " * 3, ("x" * 5000 + " " + "x" * 2000 + "y" + "x" * 3000 + " ") * 3]
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling_variants(docs).collect()}
    assert found == _expected(texts)


def test_no_words_and_no_neighbours(spark):
    docs = spark.createDataFrame([(1, "single single single"), (2, None)], "doc_id long, text string")
    assert [tuple(r) for r in spelling_variants(docs).select("word", "n", "n_near", "form", "form_n", "root").collect()] == [
        ("single", 3, 0, None, None, "single")]
    assert spelling_variants(docs.limit(0)).count() == 0
    assert near_words(spark.createDataFrame([("abcde",), ("abcdf",)], "word string")).count() == 2
