"""Suffix arrays and repeated byte strings against brute force. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from driftload.llm.repeated_bytes import LENGTH, byte_removal_summary, repeated_spans
from driftload.llm.suffix_arrays import common_prefixes, suffix_array


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=40), st.integers(1, 3))
def test_suffixes_and_common_prefixes(values, times):
    text = values * times
    order = suffix_array(np.array(text, np.int32))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    neighbour, shared = common_prefixes(np.array(text, np.uint8), order)
    for before, at in zip(order[:-1].tolist(), order[1:].tolist(), strict=True):
        same = 0
        while max(at, before) + same < len(text) and text[at + same] == text[before + same]:
            same += 1
        assert (neighbour[at], shared[at]) == (before, same)


def brute_force(texts):
    data = [(x or "").encode() for x in texts]
    places = {}
    for i, x in enumerate(data):
        for a in range(len(x) - LENGTH + 1):
            places.setdefault(x[a : a + LENGTH], []).append((i, a))
    gone = [set() for _ in data]
    for found in places.values():
        for i, a in found if len(found) > 1 else ():
            gone[i].update(range(a, a + LENGTH))
    for x, cut in zip(data, gone, strict=True):
        kept = bytes(c for i, c in enumerate(x) if i not in cut)
        yield len(x), len(cut), sum(i - 1 not in cut for i in cut), hashlib.sha256(kept).hexdigest()


def texts():
    dice = random.Random(3)
    words = lambda n: " ".join(dice.choices(["the", "für", "house", "a", "cat", "x1", "Ω"], k=n))
    long, short = words(400), words(120)
    some = [None, "", words(50), long, long, long[:700] + words(100), words(30) + long[200:900] + words(50)]
    some += ["a" * 3000, "b" * 401, "c" * 400, "ab" * 900, f"{short}!{short}", short[:399], short[:400], f"{short[1:401]}?"]
    return some + [words(40) + long[300 + i : 760 + i] + words(20) for i in range(20)] + [long[10:500]] * 4


@pytest.mark.parametrize("shard_bytes", [3 << 20, 3000, 50])  # one shard, homes split by anchor, crowded anchors
def test_repeated_strings_go_everywhere(spark, monkeypatch, shard_bytes):
    rows = [(i if i % 7 else None, x, "mine") for i, x in enumerate(texts())]
    documents = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    monkeypatch.setitem(byte_removal_summary.__globals__, "repeated_spans", lambda x: repeated_spans(x, shard_bytes))
    want = [(i, *x) for (i, _, _), x in zip(rows, brute_force(texts()), strict=True)]
    assert sorted(map(repr, map(tuple, byte_removal_summary(documents).collect()))) == sorted(map(repr, want))


def test_no_documents(spark):
    assert byte_removal_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0
