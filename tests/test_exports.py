"""Jobs that run straight from JSON-lines and CSV exports, against brute force."""

import itertools
import json
import random
from collections import Counter, defaultdict

import pytest

from revmine.operators.rules import association_rules
from revmine.plans import review_jobs


def rules_by_hand(baskets, support, confidence):
    count = Counter(s for b in baskets for n in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), n))
    for items, n in count.items():
        for out in items if n >= support else ():
            rest = tuple(x for x in items if x != out)
            if rest and n / count[rest] >= confidence:
                yield rest, out, n, round(n / count[rest], 9), round(n / count[rest] * len(baskets) / count[out,], 9)


def rows(df):
    return {(tuple(r.antecedent), r.consequent, r.support, round(r.confidence, 9), round(r.lift, 9)) for r in df.collect()}


@pytest.fixture(scope="module")
def visits():
    """Made-up baskets in which some businesses go together, named with the characters that CSV must keep apart."""
    chance = random.Random(3)
    names = ["a,b", 'say "hi"', " led", "trailing ", "line\nbreak", "back\\slash", "é", "#x", "plain", "business_id"]
    return [{names[i] for i in range(10) if chance.random() < (0.75 if i % 3 == u % 3 else 0.2)} or {"a,b"} for u in range(60)]


@pytest.mark.parametrize(("support", "confidence"), [(6, 0.5), (10, 0.75), (3, 1.0), (61, 0.0)])
def test_rules_match_brute_force(spark, visits, support, confidence):
    baskets = spark.createDataFrame([(sorted(v),) for v in visits], "items array<string>")
    want = set(rules_by_hand(visits, support, confidence))
    assert rows(association_rules(baskets, support, confidence)) == want
    assert support > 60 or any(len(r[0]) > 1 for r in want)


def test_category_ranking_from_json_lines(spark, tmp_path):
    """Made-up exports: an edit a microsecond later counts, names are trimmed and counted once, unknown businesses drop out."""
    businesses = [("b1", " Cafés ,Bars,, Bars"), ("b2", "Bars,bars"), ("b3", None), ("b4", ""), ("b5", "Unvisited"), ("b6", "Arts")]
    reviews = [
        ("r1", "b1", 5.0, "2025-01-01T10:00:00.000001Z", "first\nline"), ("r1", "b1", 2.0, "2025-01-01T10:00:00.000002Z", "é   😀"),
        ("r2", "b1", 4.0, "2025-01-01T10:00:00Z", None), ("r3", "b2", 3.0, "2025-01-02T10:00:00Z", ""), ("r3", "b2", 3.0, "2025-01-02T10:00:00Z", ""),
        ("r4", "b3", 1.0, "2025-01-01T10:00:00Z", "x"), ("r5", "gone", 1.0, "2025-01-01T10:00:00Z", "x"), ("r6", "b6", 3.0, "2025-01-01T10:00:00Z", "x"),
    ]
    dump = lambda rows: "".join(json.dumps(r, ensure_ascii=False) + "\n" for r in rows)
    texts = {
        "businesses": dump({"business_id": b, "categories": c, "hours": {"Monday": "8:0-17:0"}} for b, c in businesses),
        "reviews": dump({"review_id": r, "business_id": b, "stars": s, "ingested_at": t, "text": text} for r, b, s, t, text in reviews),
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    got = [tuple(r) for r in review_jobs.category_ranking(spark, str(tmp_path / "reviews"), str(tmp_path / "businesses")).orderBy("rank").collect()]
    stars = defaultdict(list)
    for names, own in (({"Cafés", "Bars"}, [2.0, 4.0]), ({"Bars", "bars"}, [3.0]), ({"Arts"}, [3.0])):
        for name in names:
            stars[name] += own
    means = sorted((-sum(s) / len(s), name, len(s)) for name, s in stars.items())
    assert got == [(i + 1, name, n, -mean) for i, (mean, name, n) in enumerate(means)]
    (tmp_path / "reviews").write_text(texts["reviews"] + '{"review_id": "r9", "stars": \n', encoding="utf-8")
    with pytest.raises(Exception, match="(?i)malformed"):
        review_jobs.category_ranking(spark, str(tmp_path / "reviews"), str(tmp_path / "businesses")).collect()
