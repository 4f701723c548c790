"""Runs, repeated byte strings and hard negatives against plain versions."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from whisker.llm.hard_negatives import integer_vectors, mine_hard_negatives, strassen
from whisker.llm.periodic_runs import find_runs, with_runs
from whisker.llm.repeated_bytes import remove_repeated_bytes, suffix_order
from whisker.runtime import ship_package

PARTS = st.lists(st.tuples(st.lists(st.sampled_from("abcd"), min_size=1, max_size=9), st.integers(1, 7)), max_size=6)


def plain_runs(words, min_words, min_exponent):
    """Compare all words so far apart, for every period."""
    found = []
    for period in range(1, len(words) // min_exponent + 1):
        at = period
        while at < len(words):
            start = at - period
            while at < len(words) and words[at] == words[at - period]:
                at += 1
            smaller = any(all(words[i] == words[i - p] for i in range(start + p, at)) for p in range(1, period))
            if at - start >= max(min_words, min_exponent * period) and not smaller:
                found.append((start, at - start, period))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(max_examples=300, deadline=None)
@given(PARTS, st.sampled_from([(24, 3), (3, 3), (12, 4)]))
def test_runs_match_plain_search(parts, limits):
    words = [w for part, times in parts for w in part * times]
    assert find_runs(" ".join(words).encode(), *limits) == plain_runs(words, *limits)


def test_collapsed_texts(spark):
    ship_package(spark)
    # Made up: a phrase said ten times between other words, and odd rows.
    rows = [(1, "so\the " + "no no  yes\n" * 10 + "she said"), (2, None), (3, ""), (4, "a b c"), (5, "x " * 30), (5, "x " * 30), (None, "y" * 10_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS runs")
    got = with_runs(docs).collect()
    assert len(got) == len(rows) and got[0].asDict().keys() == {"doc_id", "text", "runs", "collapsed"}
    by_id = {r["doc_id"]: r for r in got}
    assert by_id[1]["collapsed"] == "so\the no no  yes\nshe said"
    assert [tuple(r) for r in by_id[1]["runs"]] == [(2, 30, 3)]
    assert by_id[2]["collapsed"] is None and by_id[2]["runs"] == []
    assert (by_id[3]["collapsed"], by_id[4]["collapsed"], by_id[5]["collapsed"]) == ("", "a b c", "x ")
    assert with_runs(docs.limit(0)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 4), max_size=40))
def test_suffix_order_matches_sorting(symbols):
    symbols = [*symbols, 0]
    assert suffix_order(np.array(symbols)).tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def plain_cut(texts, window):
    starts = Counter(t[i:i + window] for t in texts for i in range(len(t) - window + 1))
    for t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for i in range(len(t) - window + 1):
            if starts[t[i:i + window]] > 1:
                gone[i + 1:i + 1 + window] = True
        yield bytes(b for b, g in zip(t, gone[1:]) if not g), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum())


@pytest.mark.parametrize("window, max_segments", [(200, 10_000), (12, 10_000), (12, 3), (2, 10_000)])
def test_cut_bytes_match_plain_search(spark, window, max_segments):
    ship_package(spark)
    rng = np.random.default_rng(window)
    passages = ["".join(rng.choice(list("abcdé "), size)) for size in (30, 199, 200, 201, 600)]
    texts = ["".join(passages[i] + "".join(rng.choice(list("abcdefgh"), 40)) for i in rng.integers(0, 5, 3)) for _ in range(60)]
    texts += ["z" * 900, "ab" * 300, "", None, texts[0], texts[0], "short", "é" * 150]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS kept", "1 AS start").repartition(5)
    got = {r["doc_id"]: r for r in remove_repeated_bytes(docs, window=window, max_segments=max_segments).collect()}
    plain = plain_cut([(t or "").encode() for t in texts], window)
    for i, (kept, n_removed, n_spans) in enumerate(plain):
        assert (got[i]["n_removed"], got[i]["n_spans"]) == (n_removed, n_spans), i
        assert got[i]["kept"] == (None if texts[i] is None else kept)
    assert remove_repeated_bytes(docs.limit(0)).count() == 0


@settings(deadline=None)
@given(st.tuples(*[st.integers(1, 20)] * 3), st.integers(0, 1 << 32))
def test_strassen_matches_plain_product(shape, seed):
    rng = np.random.default_rng(seed)
    rows, inner, columns = shape
    a, b = (rng.integers(-1 << 28, 1 << 28, size) for size in ((rows, inner), (inner, columns)))
    assert (strassen(a, b, leaf=4) == a @ b).all()


def test_hard_negatives_match_plain_search(spark, monkeypatch):
    monkeypatch.setattr("whisker.llm.hard_negatives.CANDIDATE_BLOCK", 64)
    monkeypatch.setattr("whisker.llm.hard_negatives.ANCHOR_BLOCK", 16)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=9) + 1).tolist(), int(rng.integers(0, 4))) for i in range(300)]
    rows += [(300 + i, rows[7][1], i % 4) for i in range(12)]       # ties
    odd = [(900, None, 1), (901, [1.0] * 9, None), (902, [float("nan")] * 9, 1), (903, [None] * 9, 1), (None, [1.0] * 9, 1), (904, [1e30] * 9, 1), rows[0]]
    other_length = [(950, [1.0, 1.0], 1), (951, [2.0, 1.0], 1), (952, [1.0, 0.5], 2)]
    table = integer_vectors(spark.createDataFrame([*rows, *odd, *other_length], "vec_id long, embedding array<double>, label int"))
    got = defaultdict(list)
    for r in mine_hard_negatives(table, table.where("id % 10 = 0")).orderBy("rank").collect():
        got[r["anchor_id"], r["positive_id"], r["positive_score"]].append((r["negative_id"], r["negative_score"]))
    expected = {}
    for group in (rows, other_length):
        vectors = {i: [int(np.floor(256 * x)) for x in v] for i, v, _ in group}
        labels = {i: label for i, _, label in group}
        for anchor in (i for i in vectors if i % 10 == 0):
            ranked = sorted((-sum(x * y for x, y in zip(vectors[anchor], v)), i) for i, v in vectors.items() if i != anchor)
            for score, positive in [(-s, i) for s, i in ranked if labels[i] == labels[anchor]][:5]:
                near = [(i, -s) for s, i in ranked if labels[i] != labels[anchor] and 30 * score <= -100 * s <= 90 * score][:10]
                if near:
                    expected[anchor, positive, score] = near
    assert dict(got) == expected
    assert mine_hard_negatives(table, table.limit(0)).count() == 0


