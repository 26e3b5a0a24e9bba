"""Ranked search against scores of every document. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from driftload.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def brute_force(documents, items, top=20):
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    counted = [(i, Counter(terms(x)), len(terms(x))) for i, x in documents if terms(x)]
    total, length = len(counted), sum(n for _, _, n in counted)
    holding = Counter(x for _, c, _ in counted for x in c)
    for item, text in items:
        scores = []
        for i, c, n in counted:
            slope = 75 + 25 * n * total // length
            parts = (math.floor(1000 * math.log((2 * total + 2) / (2 * holding[x] + 1))) * (10**9 * c[x] // (1000 * c[x] + 12 * slope)) for x in terms(text) if x in c)
            scores.append((-sum(parts), i))
        best = sorted(x for x in scores if x[0] < 0 and x[1] is not None)[:top]
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(best, start=1))


@pytest.mark.parametrize("pass_terms", [500_000, 200])
def test_the_best_documents_of_every_item(spark, monkeypatch, pass_terms):
    monkeypatch.setattr(ranked_search, "PASS_TERMS", pass_terms)
    dice = random.Random(2)
    text = lambda n: " ".join("".join(dice.choices("abEé1", k=dice.randint(1, 3))) for _ in range(n))
    documents = [(i if i % 11 else None, text(dice.randint(0, 80))) for i in range(500)]
    documents += [(1000 + i, "a b é,E1 a") for i in range(60)] + [(2000, None), (2001, ""), (2001, "ab-ab?ab")]
    items = [(i, text(dice.randint(1, 30))) for i in range(30)] + [(None, "ab ab E"), (98, None), (99, "zzzz")]
    got = ranked_search.ranked_documents(
        spark.createDataFrame([(*x, 1) for x in documents], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, brute_force(documents, items)))


def test_nothing_to_search(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    one = spark.createDataFrame([(1, 1, "a")], none.schema)
    assert ranked_search.ranked_documents(none, one).count() == ranked_search.ranked_documents(one, none).count() == 0
