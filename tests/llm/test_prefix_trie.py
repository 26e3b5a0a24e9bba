"""The prefix trie against rebuilt conversations. All chat turns are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from driftload.llm import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth string"  # the last clashes with an inner name


def brute_force(rows):
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [x[2:] for x in sorted(v)] for c, v in turns.items()}
    members, ends = defaultdict(set), defaultdict(list)
    for c in sorted(turns):
        head = zlib.crc32(str(c).encode()) % 4
        rebuilt = tuple(turns.get(c - c % 20, [])[:head] + turns[c][head:])
        for depth in range(len(rebuilt) + 1):
            members[rebuilt[:depth]].add(c)
        ends[rebuilt].append(c)
    children = Counter(x[:-1] for x in members if x)
    leaves, saved = Counter(), Counter()
    for x, of in members.items():
        for depth in range(len(x) + 1):
            leaves[x[:depth]] += x not in children
            saved[x[:depth]] += (len(of) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", x[-1][1])) if x else 0
    for x, of in members.items():
        digest = hashlib.sha256(",".join(map(str, ends.get(x, []))).encode()).hexdigest()
        yield min(of), len(x), min(members[x[:-1]]) if x else None, len(of), children[x], leaves[x], saved[x], digest


@pytest.mark.parametrize("block", [4096, 50])
def test_every_node(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK", block)
    dice = random.Random(5)
    rows = [
        (c, dice.choice([t, t, None, 3]), dice.choice(["user", None, "assistant"]), dice.choice(["a b", "a", None, "", "x\ty z"]), "mine")
        for c in range(150)
        if c not in (40, 41)  # a family without base
        for t in range(dice.randint(1, 7))
    ]
    rows += [(7, i, "user", str(i % 3), "") for i in range(300)]  # a very long conversation
    rows += [(None, 1, "user", "q", ""), (200, None, None, None, None), *rows[:1] * 3]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(3)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, brute_force(rows)))


def test_colliding_fingerprints_are_noticed(spark, monkeypatch):
    # With multipliers of 1 the order of turns makes no difference to a fingerprint.
    real = prefix_trie._bases
    weak = lambda attempt: [1, 1] if attempt == 0 else real(attempt)
    monkeypatch.setattr(prefix_trie, "_bases", weak)
    rows = [(c, t, "user", x, "") for c, texts in ((60, "ab"), (61, "ba"), (62, "ab")) for t, x in enumerate(texts)]
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, brute_force(rows)))


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
