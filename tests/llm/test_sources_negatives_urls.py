"""Source distances, hard negatives and page verdicts against brute-force versions on rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import divergence, negatives, urls


def distances(rows, least_docs, most_terms):
    """All rows of the source audit, by comparing every source with every other one term by term."""
    found, docs = {}, {}
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall("[a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found.setdefault((lang, source), Counter()).update(terms)
        docs.setdefault(lang, Counter()).update(set(terms))
    result = set()
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= least_docs]
        counts = {s: found[l, s] for l, s in found if l == lang}
        usual = sum(counts.values(), Counter())

        def share(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        shares, whole = {s: share(c) for s, c in counts.items()}, share(usual)
        for source, own in shares.items():
            far = [(-sum(abs(own[t] - other[t]) for t in kept), s.encode()) for s, other in shares.items() if s != source]
            apart = [(whole[t] - own[t], t.encode()) for t in kept if counts[source][t] and own[t] > whole[t]]
            for part, values in (("pair", sorted(far)), ("term", sorted(apart)[:most_terms])):
                result |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(values)}
    return result


@pytest.mark.parametrize("at_once", [1, 1 << 21])
def test_sources_are_as_far_apart_as_their_terms(spark, monkeypatch, at_once):
    monkeypatch.setattr(divergence, "PAIRS_AT_ONCE", at_once)
    rng = random.Random(2)
    pool = ["The", "the", "Été", "été", "É", "x1y", "ß", *(chr(97 + i) * 3 for i in range(20))]
    rows = [
        (rng.choice(["en", "en", "de", None]), rng.choice(["s", "t", "u", "é", "", None]), " ".join(rng.choices(pool, k=rng.randint(0, 12))))
        for _ in range(300)
    ]
    rows += [("en", "hot", "the the aaa")] * 200 + [("en", "bare", None), ("xx", "a", "once"), ("xx", "b", ""), ("yy", "alone", "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, place int").repartition(5)
    got = divergence.audit_sources(docs, least_docs=10, most_terms=4).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == distances(rows, 10, 4)
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_the_curve_steps_from_cell_to_neighbour():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = negatives.hilbert_keys(grid, 3)
    walk = grid[sorted(range(len(grid)), key=keys.__getitem__)]
    assert len(set(keys)) == len(grid) and set(np.abs(np.diff(walk, axis=0)).sum(axis=1)) == {1}


def hard_negatives(rows):
    """All negatives, by scoring every anchor with every vector."""
    whole = {i: ([int(np.floor(256 * x)) for x in v], label) for i, v, label in rows}
    found = set()
    for anchor, (vector, label) in whole.items():
        if anchor % 10:
            continue
        scores = sorted(
            (-sum(a * b for a, b in zip(vector, v)), i) for i, (v, _) in whole.items() if i != anchor and len(v) == len(vector)
        )
        for high, positive in [s for s in scores if whole[s[1]][1] == label][:5]:
            fits = [(-s, i) for s, i in scores if whole[i][1] != label and -80 * high <= -100 * s <= -100 * high][:5]
            found |= {(anchor, positive, rank + 1, i, -high, s) for rank, (s, i) in enumerate(fits)}
    return found


@pytest.mark.parametrize("size", [1.0, 3e5])
def test_hard_negatives_equal_scoring_all_vectors(spark, monkeypatch, size):
    monkeypatch.setattr(negatives, "BLOCK_VALUES", 48)
    monkeypatch.setattr(negatives, "ANCHORS", 9)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 4))
    rows = [(i, list(map(float, size * (centres[i % 6] + rng.normal(scale=0.1, size=4)))), i % 5) for i in range(160)]
    rows += [(160 + i, rows[0][1], i % 2) for i in range(40)]  # ties
    rows += [(300, [1.0], 1), (301, [1.0], 1), (302, [0.9], 2), (310, [], 1)]
    odd = [(320, None, 1), (321, [1.0, None], 1), (322, [float("nan")] * 4, 1), (330, [float("inf")] * 4, 1), (340, rows[0][1], None), (None, [1.0], 1)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:30]], "vec_id long, embedding array<double>, label int, point string")
    got = negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == hard_negatives(rows)
    assert negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_block_ranges_leave_out_far_blocks():
    near, far, most = np.array([[90, 90]]), np.array([[-90, -90]]), np.array([[[5_000, negatives.MOST]]])
    anchors = np.array([[100, 100]])
    assert negatives._may_meet(anchors, near - 5, near + 5, most).all()
    assert not negatives._may_meet(anchors, far - 5, far + 5, most).any()


RULES = [("com", "/", True), ("Example.com", "/en/", False), ("www.example.com", "/en/", True), ("net", "/es/", False), ("both.org", "/", False), ("both.org", "/", True)]


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(RULES, "host string, path string, allow boolean")


def test_the_longest_rule_that_fits_decides(spark, rules):
    cases = {
        "http://a.com": (None, "allow"),
        "http://a.com/x#en": ("com/", "allow"),
        "HTTP://EXAMPLE.com/en/a?b": ("example.com/en/", "block"),
        "https://m.www.example.com/en/": ("www.example.com/en/", "allow"),
        "https://badexample.com/en/": ("com/", "allow"),
        "https://x.net/es/1": ("net/es/", "block"),
        "https://x.net/ES/1": (None, "allow"),
        "https://both.org/": ("both.org/", "allow"),
        "x.net/es/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
        "http://" + "a." * 3_000 + "net/es/" + "b" * 9_000: ("net/es/", "block"),
    }
    pages = spark.createDataFrame([(u, None, "own") for u in cases] * 2, "url string, html string, rule string")
    found = urls.judge_pages(pages, rules).collect()
    assert len(found) == 2 * len(cases) and {r.url: (r.rule, r.verdict) for r in found} == cases
    assert urls.judge_pages(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in urls.judge_pages(pages, rules.limit(0)).collect()} == {"allow"}


def test_aliases_of_a_blocked_page_are_blocked(spark, rules):
    # Made-up pages: a chain of redirects and canonical links ends at a blocked address that wasn't fetched.
    canonical = '<head><LINK href="{}" rel="canonical"></head>'.format
    refresh = "<meta content='0; URL=/third?a=1&amp;b=2' http-equiv='refresh'>"
    pages = [
        ("http://first.org/", None, "block"),
        ("http://second.org/a/b", refresh, "block"),
        ("http://SECOND.org/third?a=1&b=2#top", canonical("//bad.net/es/x"), "block"),
        ("http://fine.com/", canonical("http://bad.net/es/x"), "allow"),  # a rule of its own allows it
        ("http://other.org/", canonical("next"), "allow"),
        ("http://other.org/next", canonical("http://other.org/next"), "allow"),
        *((f"http://copy.org/{i}", canonical("http://bad.net/es/x"), "block") for i in range(200)),
    ]
    redirects = spark.createDataFrame([("http://first.org", "http://second.org/a/b"), (None, "x"), ("junk", "http://first.org/")], "source string, target string")
    found = urls.judge_pages(spark.createDataFrame([p[:2] for p in pages], "url string, html string"), rules, redirects)
    assert {r.url: r.verdict for r in found.collect()} == {url: verdict for url, _, verdict in pages}
