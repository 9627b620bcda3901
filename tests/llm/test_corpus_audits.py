"""Filter audits, hard negatives and language-model scores against brute force, on small made-up rows."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from revmine.llm import hard_negatives
from revmine.llm.filter_audit import filter_interactions, filter_orders

SCHEMA = "doc_id long, text string, source string, n long, word string, part string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made up: null, empty and blank texts, odd white space, copies, a long text, and runs of a few words."""
    chance = random.Random(5)
    words = ["".join(chance.choice("abéXY$") for _ in range(chance.randrange(1, 6))) for _ in range(90)]
    runs = [" ".join(chance.choice(words) for _ in range(chance.choice((3, 60, 200)))) for _ in range(40)]
    return [None, "", " ", " \n\t", "a", "A", "a", "a\x1cb \x0b c ", "日本 語\r\nb", "ab " * 9_000, *runs, *runs[:9]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, (None, "", "s", "t")[i % 4], 1, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def failed(text, first):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    signs = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
             "D": bool(re.search(r"[#$%&*|]", text)), "E": not first}
    return {letter for letter, fails in signs.items() if fails}


def test_filter_orders_match_playing_them_through(spark, docs, texts):
    labels = spark.createDataFrame([(i, (1, 0, None)[i % 3], i % 2) for i in range(0, 50, 2)] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    marks = {i: (i % 3 == 0, i % 2 == 1) for i in range(0, 50, 2)}
    rows = [((None, "", "s", "t")[i % 4] or "", failed(t, all((t or "") != (u or "") for u in texts[:i])), *marks.get(i, (False, False))) for i, t in enumerate(texts)]
    want, shapley = {}, Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        for part in ("", "s", "t"):
            for k, letter in enumerate(order):
                before = set(order[:k])
                own = [(f, good, toxic) for p, f, good, toxic in rows if p == part]
                gone = [x for x in own if letter in x[0] and not before & x[0]]
                kept = sum(not (before | {letter}) & f for f, _, _ in own)
                again = sum(letter in f and bool(before & f) for f, _, _ in own)
                alone = sum(f == {letter} for f, _, _ in own)
                want[part, order, k + 1] = (kept, len(gone), again, alone, sum(x[1] for x in gone), sum(x[2] for x in gone))
                shapley[part, letter] += len(gone)
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_interactions(docs, labels).collect()}
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_filter_orders_odd_rows(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(docs.limit(0), labels).count() == 0
    # rows without an id are neither copies nor make others copies; repeated rows each count
    odd = spark.createDataFrame([(None, "a", "s"), (None, "a", "s"), (1, "a", "s"), (1, "a", "s"), (2, "a", "s")], "doc_id long, text string, source string")
    first = filter_interactions(odd, labels).filter("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed) == (4, 1)
    masks = spark.createDataFrame([(None, None, None, None), ("p", 3, 1, 0)], "part string, mask int, good int, toxic int")
    assert {tuple(r) for r in filter_orders(masks, "XY").filter("filter_order = 'YX'").collect()} == {
        ("", "YX", 1, 1, 0, 0, 0, 0, 0, 0), ("", "YX", 2, 1, 0, 0, 0, 0, 0, 0), ("p", "YX", 1, 0, 1, 0, 0, 1, 0, 1), ("p", "YX", 2, 0, 0, 1, 0, 0, 0, 1)}
    with pytest.raises(ValueError):
        filter_orders(masks, "XX")


def brute_negatives(rows, anchors, positives=5, negatives=10):
    best = lambda found: sorted(found, key=lambda x: (-x[1], x[0]))
    for a in anchors & rows.keys():
        label, vector = rows[a]
        scores = {i: int(np.dot(v, vector)) for i, (_, v) in rows.items()}
        for p, high in best([(i, s) for i, s in scores.items() if i != a and rows[i][0] == label])[:positives]:
            fit = best([(i, s) for i, s in scores.items() if rows[i][0] != label and 30 * high <= 100 * s <= 90 * high])
            yield from ((a, p, k + 1, i, high, s) for k, (i, s) in enumerate(fit[:negatives]))


def test_hard_negatives_match_scoring_all_rows(spark, monkeypatch):
    """Small pages, groups and blocks, clustered vectors with ties, copies, zero and very long ones."""
    for name, size in (("PAGE", 8), ("GROUP", 60), ("BLOCK", 7), ("SAMPLE", 100)):
        monkeypatch.setattr(hard_negatives, name, size)
    chance = np.random.default_rng(2)
    centres = chance.integers(-60, 60, (6, 5))
    vectors = [centres[i % 6] + chance.integers(-9, 9, 5) for i in range(280)] + [centres[0]] * 15 + [np.zeros(5, int)] * 3 + [centres[1] * 900] * 2
    rows = {i: (int(chance.integers(0, 3)), [int(x) for x in v]) for i, v in enumerate(vectors)}
    odd = [(None, 1, [1] * 5), (900, None, [1] * 5), (901, 1, None), (902, 1, [1, None, 1, 1, 1]), (0, *rows[0])]
    table = spark.createDataFrame([(i, *r) for i, r in rows.items()] + odd, "id long, label int, vector array<long>").repartition(4)
    got = hard_negatives.hard_negatives(table, table.filter("id % 9 = 0")).collect()
    want = set(brute_negatives(rows, {i for i in range(1_000) if i % 9 == 0}))
    assert len(got) == len(want) > 100 and {tuple(r) for r in got} == want
    assert hard_negatives.hard_negatives(table.limit(0), table).count() == 0
    assert hard_negatives.hard_negatives(table, table.limit(0)).count() == 0


def test_pages_out_of_reach_are_skipped():
    """Ranges of distances alone rule out a far page, and never one that holds a row within the window."""
    chance = np.random.default_rng(4)
    splits, anchors = chance.integers(-90, 90, (6, 4)), chance.integers(-90, 90, (50, 4))
    skipped = 0
    for _ in range(200):
        page = chance.integers(-90, 90, 4) + chance.integers(-5, 5, (20, 4))
        seen, norms = hard_negatives.distances(page, splits), (page**2).sum(axis=1)
        low = chance.integers(-9_000, 9_000, 50)
        high = low + 2_000
        near = hard_negatives.reachable(np.array([norms.min(), norms.max()]), seen.min(axis=0), seen.max(axis=0), hard_negatives.distances(anchors, splits), (anchors**2).sum(axis=1), low, high)
        scores = anchors @ page.T
        holds = ((scores >= low[:, None]) & (scores <= high[:, None])).any(axis=1)
        assert not (holds & ~near).any()
        skipped += (~near).sum()
    assert skipped > 1_500  # of 10,000
