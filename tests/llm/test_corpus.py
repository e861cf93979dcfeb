"""The corpus operators against plain-Python versions on small made-up texts, odd rows included."""

from __future__ import annotations

import collections
import hashlib
import random
import re
import time

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from martflow.llm import (fingerprints, interpolation, leaks, line_quality, line_runs, mixing, near_copies, repeats,
                          secret_scan, url_filter)
from martflow.llm.components import connected_components

WORDS = [f"w{i}" for i in range(60)]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts with copies, edits, nulls, blanks and one long text."""
    rng = random.Random(5)
    made = [_text(rng, n) for n in (1, 2, 3, 40, 80, 120, 200, 3000)]
    made += [made[4], made[5] + " extra", "x " + made[6], made[3] + "\n" + made[4], None, "", " \n\t ", "ÄÖ ß  x y"]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "n", "keep", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n string, chunk string, share long")


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_windows_are_removed(docs, texts):
    size, seen = 10, collections.Counter()
    for t in texts.values():
        w = _words(t)
        seen.update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    for r in repeats.remove_repeats(docs, size).collect():
        w = _words(texts[r.doc_id])
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for j in range(i, i + size)}
        assert r.text == " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (r.n_words, r.n_removed) == (len(w), len(gone))


def test_near_copy_groups_equal_all_pairs(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = _words(t.lower() if t else t)
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            union = len(sets[a] | sets[b])
            if union and 100 * len(sets[a] & sets[b]) >= 80 * union:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(docs, 2).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_crowded_documents_are_posted_again_without_shuffling_their_texts(docs, monkeypatch):
    plans, post = [], near_copies._grouped_posts
    monkeypatch.setattr(near_copies, "_grouped_posts", lambda d, size: plans.append(
        d._jdf.queryExecution().executedPlan().toString()) or post(d, size))
    near_copies.near_copies(docs, 2)
    assert plans and not any("Exchange" in p or "Join" in p for p in plans)


def test_language_model_counts_and_held_out_gain(spark):
    # Invented texts in which every word has a usual successor, so pairs help.
    rng = random.Random(1)
    rows = []
    for i in range(120):
        at, out = rng.randrange(60), []
        for _ in range(80):
            at = (at * 7 + 3) % 60 if rng.random() < 0.9 else rng.randrange(60)
            out.append(WORDS[at])
        rows.append((i, " ".join(out)))
    docs = spark.createDataFrame([*rows, (120, None), (121, "")], "doc_id long, text string")
    scores = {r.doc_id: r for r in interpolation.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    assert scores[4].n_tokens == 81 and scores[121].n_tokens == 1
    assert scores[4].train_tokens == sum(len(_words(t)) + 1 for i, t in enumerate([*(t for _, t in rows), "", ""]) if i % 4)
    held = [r for r in scores.values() if not r.learn]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held)


def test_line_runs_keep_the_first_copy(spark):
    rows = [(1, "a\nx\nx\nx\nx\nb"), (2, "a\nb\nc"), (3, "a\nb\n\nc\nd"), (4, None), (5, ""), (6, "a\nb")]
    docs = spark.createDataFrame([(i, t, "r") for i, t in rows], "doc_id long, text string, runs string")
    found = {r.doc_id: r.text for r in line_runs.remove_repeated_runs(docs).collect()}
    assert found == {1: "a\nx\nb", 2: "a\nb\nc", 3: "d", 4: None, 5: "", 6: "a\nb"}


def test_long_lines_count_as_runs(spark):
    # Invented texts; the passage is one line, and "two shorter / lines here" only counts as a whole.
    passage = " ".join(WORDS)
    rows = [(1, f"one\n{passage}\nyes\ntwo shorter\nlines here"), (2, f"other\n  {passage}\nyes"), (3, f"third\n{passage}\nend\nyes"),
            (4, "two shorter\nlines here\nfourth"), (5, "lines here\nfifth\ntwo shorter"), (6, passage), (7, f"{passage}\nyes\nnew")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_runs.remove_repeated_runs(docs).collect()}
    assert found == {1: rows[0][1], 2: rows[1][1], 3: "third\nend\nyes", 4: "fourth", 5: rows[4][1], 6: "", 7: "new"}


def test_line_runs_equal_plain_search(spark):
    # Invented lines of 1 to 21 characters; some documents repeat long stretches of others, or themselves.
    rng = random.Random(9)
    pool = ["x" * n for n in (1, 2, 7, 9, 12, 21)] + ["y", "z"]
    docs = {i: [rng.choice(pool) for _ in range(rng.randrange(30))] for i in range(12)}
    long = [f"line {i}" for i in range(70)]
    docs |= {12: long, 13: ["new", *long[5:60], "end"], 14: ["y"] * 40, 15: docs[3] + long[:20] + docs[4], 16: long, 17: []}
    wanted, at = {}, [(i, j) for i in docs for j in range(len(docs[i]))]
    for i, lines in docs.items():
        gone = set()
        for j in range(len(lines)):
            for a, b in at[:at.index((i, j))]:
                n = 0
                while j + n < len(lines) and b + n < len(docs[a]) and lines[j + n] == docs[a][b + n]:
                    n += 1
                if n >= 3 or sum(map(len, lines[j:j + n])) >= 20:
                    gone |= set(range(j, j + n))
        wanted[i] = gone
    rows = [(i, "\n".join(lines)) for i, lines in docs.items()]
    found = {r.doc_id: r.runs for r in line_runs.repeated_runs(spark.createDataFrame(rows + rows[3:5], "doc_id long, text string")).collect()}
    assert {i: {j for r in runs for j in range(r.start, r.end)} for i, runs in found.items()} == {i: g for i, g in wanted.items() if g}
    assert all(a.end < b.start for runs in found.values() for a, b in zip(runs, runs[1:]))
    assert [(r.start, r.end, r.first_doc, r.first_line) for r in found[13]] == [(1, 56, 12, 5)]
    assert [(r.start, r.end, r.first_doc, r.first_line) for r in found[16]] == [(0, 70, 12, 0)]


def test_long_texts_do_not_slow_the_fit():
    # Invented lines; one text has as many as 20,000.
    texts = ["\n".join(["A plain line of words."] * 20_000), "BAD!! LINE!!\nBAD!! LINE!!", "A plain line."]
    begin = time.monotonic()
    weights, stay = line_quality.fit(texts, [1, 0, 1])
    assert time.monotonic() - begin < 60 and stay > 0


def test_fingerprints_estimate_likeness(docs, texts):
    other = docs.withColumn("other", F.concat(F.coalesce("text", F.lit("")), F.lit(" end")))
    found = {r.doc_id: r for r in fingerprints.fingerprints(other, ["text", "other"]).withColumn(
        "near", fingerprints.likeness(F.col("text"), F.col("other"))).collect()}
    assert found[4].text == found[8].text and found[4].text != found[5].text
    assert found[12].text == found[13].text == [0] * fingerprints.SAMPLES
    assert found[7].near > 0.85 and found[12].near == 0


def test_fingerprints_tell_likeness_within_a_twentieth(spark):
    # Two texts that share 70 of 100 words, under many names: the spread of the estimate is what counts.
    rows = [(i, " ".join(f"a{i}x{j}" for j in range(85)), " ".join(f"a{i}x{j}" for j in range(15, 100))) for i in range(200)]
    prints = fingerprints.fingerprints(spark.createDataFrame(rows, "doc_id long, a string, b string"), ["a", "b"])
    near = [r[0] for r in prints.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert abs(sum(near) / 200 - 0.7) < 0.02 and (sum((n - 0.7) ** 2 for n in near) / 200) ** 0.5 < 0.05


def _fingerprint(text):
    """A fingerprint in plain Python: each number from the first round that hits it, there from the smallest hash."""
    def chained(*values):
        h = 42
        for value, size in values:
            h = xxhash.xxh64_intdigest(value.to_bytes(size, "little"), h)
        return h

    words = _words(text)
    least = {}
    for word, n in collections.Counter(words).items():
        for j in range(n):
            for turn in range(-(-fingerprints.THROWS // len(words))):
                h = chained((xxhash.xxh64_intdigest(word, 42), 8), (j, 4), (turn, 4))
                place = (h - (h >> 63 << 64)) % fingerprints.SAMPLES
                least[place] = min(least.get(place, (turn, h >> 18)), (turn, h >> 18))
    return [least.get(place, (0, 0))[1] & 0xFFFF for place in range(fingerprints.SAMPLES)]


def test_shared_words_are_sampled_once(spark, docs, texts):
    prints = fingerprints.fingerprints(docs, ["text"])
    # Whole texts are shuffled once, their words never, and no Python runs in the tasks.
    plan = prints._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert {r.doc_id: r.text for r in prints.collect()} == {i: _fingerprint(t) for i, t in texts.items()}

    bags = ["a b b", "", "c", " b\nb a", None]
    rows = [spark.createDataFrame([(i, t)], "doc_id long, text string") for i, t in enumerate(bags)]
    together = [r.text for r in fingerprints.fingerprints(
        spark.createDataFrame(list(enumerate(bags)), "doc_id long, text string"), ["text"]).orderBy("doc_id").collect()]
    assert [fingerprints.fingerprints(r, ["text"]).first().text for r in rows] == together and together[0] == together[3]


def test_leaks_survive_edits(spark):
    # Invented items and texts; a fifth of an item's words may be changed.
    rng = random.Random(2)
    items = [(i, " ".join(f"q{rng.randrange(500)}" for _ in range(n))) for i, n in enumerate((5, 14, 30, 59))]
    rows, wanted = [(99, None), (98, ""), (97, _text(rng, 500))], set()
    for i, (item, text) in enumerate(items * 10):
        words = text.split()
        for _ in range(len(words) // 5):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, _text(rng, 50) + " " + " ".join(words).upper() + " " + _text(rng, 50)))
        wanted.add((i, item))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (7, None), (8, "")], "item_id long, text string")
    docs = docs.withColumn("text", F.lower("text"))
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, benchmark).collect()} == wanted


def test_benchmark_is_fetched_in_blocks(spark, monkeypatch):
    items = [(i, f"first{i} second{i} third{i}") for i in range(7)]
    docs = spark.createDataFrame([(i, f"x {t} y") for i, t in items], "doc_id long, text string")
    benchmark, fetched = spark.createDataFrame([*items, (9, None)], "item_id long, text string"), []
    collect = type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda self: fetched.append(collect(self)) or fetched[-1])
    monkeypatch.setattr(leaks, "BLOCK", 3)
    found = {(r.doc_id, r.item_id) for r in collect(leaks.find_leaks(docs, benchmark))}
    assert found == {(i, i) for i in range(7)} and max(map(len, fetched)) == 3


def test_edit_distance_equals_plain_search():
    import numpy as np

    rng = random.Random(3)
    for _ in range(200):
        item, region = ([rng.randrange(4) for _ in range(rng.randrange(1, n))] for n in (6, 9))
        row = [0] * (len(region) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(region, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        assert leaks.best_match(np.array(item), np.array(region))[0] == min(row)


def test_secrets_with_checksums(spark):
    # All credentials here are made up for the test.
    body = "a1B2" * 7 + "zz"
    token = "ghp_" + body + secret_scan.checksum62(body)
    texts = ["pw PASSWORD: 'abcdefghijkl' x", f"see {token}.", f"see ghp_{body}AAAAAA", "AKIA" + "Z9" * 8, "é 0123456789abcdef",
             "token=short", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.secrets]
             for r in secret_scan.scan_secrets(docs).collect()}
    assert found == {0: [("assign", "PASSWORD: 'abcdefghijkl")], 1: [("checked", token)], 2: [], 3: [("access", texts[3])],
                     4: [("hex", "0123456789abcdef")], 5: [], 6: [], 7: []}


def test_blocks_reach_linked_addresses(spark):
    canonical = '<link rel="canonical" href="{}">'
    pages = [(1, "https://example.com/en/a?x=1", None), (2, "http://other.org/a", canonical.format("https://example.com/en/a")),
             (3, "http://third.org/b/", canonical.format("http://other.org/a")), (4, "http://free.org/", ""), (5, None, None),
             (6, "no address", None), (7, "http://third.org/b", None), (8, "http://www.example.com/en/a", canonical.format("/en/c"))]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame(url_filter.RULES, "rule_host string, rule_path string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_pages(pages, rules, url_filter.page_links(pages)).collect()}
    assert found == {1: ("example.com/en/", "block"), 2: (None, "block"), 3: (None, "block"), 4: (None, "allow"),
                     5: (None, "allow"), 6: (None, "allow"), 7: (None, "block"), 8: ("www.example.com/en/", "allow")}


def test_relative_links_lead_to_full_addresses(spark):
    cases = {"page.html": "http://h.org/a/b/page.html", "../x": "http://h.org/a/x", "/": "http://h.org/", "/en/./a/..": "http://h.org/en/",
             "../../../x": "http://h.org/x", "?p=2": "http://h.org/a/b/c?p=2", "next?to=http://o.org/": "http://h.org/a/b/next?to=http://o.org/",
             "//o.org/x": "http://o.org/x", "https://o.org/../x": "https://o.org/../x", "mailto:a": "mailto:a", ".": "http://h.org/a/b/"}
    pages = [("http://h.org/a/b/c?q=/1/", f"<link rel=canonical href='{t}'>") for t in cases] + [("http://h.org", "<link rel=canonical href=x>")]
    links = url_filter.page_links(spark.createDataFrame(pages, "url string, html string"))
    assert [r.to_url for r in links.collect()] == [*cases.values(), "http://h.org/x"]


def test_blocks_reach_relative_addresses(spark):
    pages = [(1, "http://site.net/es/a", ""), (2, "http://site.net/b/c", '<link rel="canonical" href="../es/a">')]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame(url_filter.RULES, "rule_host string, rule_path string, verdict string")
    found = url_filter.judge_pages(pages, rules, url_filter.page_links(pages)).collect()
    assert {r.page_id: r.verdict for r in found} == {1: "block", 2: "block"}


def test_components_of_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 50), (7, 7), (None, 3)], "a long, b long")
    found = {(r.node, r.component) for r in connected_components(links).collect()}
    assert found == {(i, 1) for i in range(1, 41)} | {(50, 50), (51, 50)}


def test_water_filling_respects_caps():
    assert mixing.water_fill([10, 100, 100], [5, 2, 1], 210, 3) == [30, 120, 60]
    assert mixing.water_fill([0, 0], [5, 2], 0, 3) == [0, 0]


def test_mix_is_near_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, _text(rng, rng.randrange(1, 60)), rng.choice(["a", "b", None])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs).groupBy("source_size").agg(F.sum(F.col("copies") * F.col("size")), F.first("target")).collect()
    assert len(plan) == 3 and all(abs(taken - target) < 0.03 * target for _, taken, target in plan)
    assert mixing.plan_mix(docs).exceptAll(mixing.plan_mix(docs)).count() == 0


def test_quality_model_judges_unseen_texts():
    rng = random.Random(6)
    good = ["\n".join(_text(rng, 12).capitalize() + "." for _ in range(5)) for _ in range(60)]
    bad = [g.upper().replace(" ", "!! ") for g in good]
    import pyarrow as pa

    weights, stay = line_quality.fit(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    x, _, first = line_quality.line_features(pa.array(good[40:] + bad[40:]))
    odds = line_quality.marginals(x @ weights, first, stay)[0]
    assert (odds[:100] > 0).all() and (odds[100:] < 0).all()


def test_quality_model_learns_from_whole_texts(spark):
    # Invented texts: the bad ones begin like the good ones and turn bad after 220 lines.
    rng = random.Random(7)
    good = ["\n".join(_text(rng, 40).capitalize() + "." for _ in range(250)) for _ in range(6)]
    bad = ["\n".join(line if i < 220 else line.upper().replace(" ", "!! ") for i, line in enumerate(g.split("\n"))) for g in good]
    rows = [(i, t, int(i < 6)) for i, t in enumerate(good + bad)] + [(12, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights, stay = line_quality.train(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    wanted = line_quality.fit(good + bad, [1] * 6 + [0] * 6)
    assert abs(weights - wanted[0]).max() < 1e-6 and abs(stay - wanted[1]) < 1e-6


def test_forward_backward_equals_enumeration():
    import itertools
    import math

    import numpy as np

    odds, stay = np.array([0.3, -1.2, 0.7, 0.1]), 0.8
    total, good = 0.0, np.zeros(4)
    for labels in itertools.product((0, 1), repeat=4):
        p = math.exp(sum(o * y for o, y in zip(odds, labels)) + stay * sum(a == b for a, b in zip(labels, labels[1:])))
        total, good = total + p, good + p * np.array(labels)
    found = line_quality.marginals(odds, np.array([0, 4]), stay)[0]
    assert np.allclose(1 / (1 + np.exp(-found)), good / total)


def test_empty_tables(spark, empty):
    assert repeats.remove_repeats(empty).count() == 0
    assert near_copies.near_copies(empty).count() == 0
    assert line_runs.remove_repeated_runs(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert secret_scan.scan_secrets(empty).count() == 0
    assert interpolation.score_texts(empty, F.lit(True)).count() == 0
    assert fingerprints.fingerprints(empty, ["text"]).count() == 0


def test_digest_of_untouched_text(spark):
    docs = spark.createDataFrame([(1, " a  b ")], "doc_id long, text string")
    text = repeats.remove_repeats(docs).first().text
    assert hashlib.sha256(text.encode()).hexdigest() == hashlib.sha256(b"a b").hexdigest()


def test_added_columns_do_not_clash(spark):
    rows = [(i, f"one line that returns everywhere\nown line {i} {i * 7}", "s", "r", "o", 2, 3) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, runs string, of string, copies int, epoch int")
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and {r[3:] for r in mixed.collect()} == {("r", "o", 2, 3)}
    cut = line_runs.remove_repeated_runs(docs, runs="cut")
    assert cut.columns == [*docs.columns, "cut"]
    assert sorted(r.text for r in cut.collect())[0] == rows[0][1] and cut.where("runs = 'r' and cut is not null").count() == 5
