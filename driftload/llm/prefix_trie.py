"""Prefix trie of rebuilt conversations, for sharing the work on common beginnings.

A conversation is rebuilt from the first turns of another one (its base) and its own turns
after as many. No rebuilt text is ever made: the fingerprint of a sequence of turns is a
product whose factors are the fingerprints of its parts, so those of all prefixes of a
rebuilt conversation follow from the prefixes of its base and of itself.

    fingerprint(x + y) = fingerprint(x) * B^len(y) + fingerprint(y)    modulo 2^64, for two B

Equal prefixes have equal fingerprints and make one node. Each prefix also refers to its last
turn by digest and to the prefix before it. All members of a node must agree in both, which
proves by induction that their turns are equal; if any don't, other B are taken.

Turns are dealt to tasks in order, wherever a conversation begins or ends, so a very long one is
spread over many tasks. The product makes its parts fit together.
"""

from __future__ import annotations

import hashlib
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftload.llm.frames import map_batches, saved, ship_package

FAMILY = 20  # conversations that share a base: the one whose id is divisible by this
HEADS = 4  # bases give 0 to 3 turns
# Depths of a conversation that are summed in one task.
BLOCK = 4096
# Conversation ids that are joined to one text before they are hashed.
PACKED_IDS = 1 << 14
NO_MEMBERS = hashlib.sha256(b"").hexdigest()
_MASK = (1 << 64) - 1
_NODE = ["depth", "f1", "f2"]
_PREFIXES = "conv_id long, depth long, f1 long, f2 long, p1 long, p2 long, digest binary, words long, ends boolean"


def head_length(conv_id: int) -> int:
    """How many turns a conversation takes from its base."""
    return zlib.crc32(str(conv_id).encode()) % HEADS


def _bases(attempt: int) -> list[int]:
    """Two odd multipliers."""
    digest = hashlib.sha256(f"turns {attempt}".encode()).digest()
    return [int.from_bytes(digest[i : i + 8], "little") | 1 for i in (0, 8)]


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _digests(column: pa.Array) -> np.ndarray:
    """The turn's two factors: rows of two 64-bit numbers."""
    return np.frombuffer(b"".join(x[:16] for x in column.to_pylist()), "<u8").reshape(-1, 2)


def _ordered(bases: list[int]):
    """Number each conversation's turns within a task's share, with the fingerprint of the turns up to each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        last, count, carried = None, 0, [0, 0]
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            ids = batch.column("conv_id").to_numpy()
            opens = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            first = np.repeat(opens, np.diff(np.append(opens, n)))
            at = np.arange(n) - first + 1
            turns = _digests(batch.column("digest"))
            if ids[0] != last:
                count, carried = 0, [0, 0]
            prefixes = []
            for lane, base in enumerate(bases):
                powers, inverse = _powers(base, n), _powers(pow(base, -1, 1 << 64), n)
                sums = np.append(np.uint64(0), np.cumsum(turns[:, lane] * inverse[:n], dtype=np.uint64))
                own = (sums[1:] - sums[first]) * powers[:n]
                own[first == 0] += np.uint64(carried[lane]) * powers[at[first == 0]]
                prefixes.append(own)
            at[first == 0] += count
            last, count, carried = ids[-1], int(at[-1]), [int(x[-1]) for x in prefixes]
            columns = [*(batch.column(x) for x in ("conv_id", "digest", "words")), pa.array(np.full(n, part)), pa.array(at)]
            columns += [pa.array(x.view(np.int64)) for x in prefixes]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "digest", "words", "part", "at", "a1", "a2"])

    return run


def _rebuilt(bases: list[int]):
    """Step that combines each conversation with the head of its base.

    Gives the prefixes within the head, and for each part of its own turns what turns
    their fingerprints into those of the rebuilt conversation: add c * B^at.
    """
    inverses = [pow(x, -1, 1 << 64) for x in bases]
    unsigned = lambda x: (x["a1"] & _MASK, x["a2"] & _MASK)

    def fingerprint(turns: list[dict]) -> list[int]:
        f = [0, 0]
        for turn in turns:
            f = [(f[i] * bases[i] + int.from_bytes(turn["digest"][8 * i : 8 * i + 8], "little")) & _MASK for i in (0, 1)]
        return f

    def first_turns(parts: list[dict]) -> list[dict]:
        return [turn for part in parts for turn in part["first"]][: HEADS - 1]

    signed = lambda x: x - (1 << 64) if x >> 63 else x

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, parts, base in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "parts", "base")), strict=True):
            parts = sorted(parts, key=lambda x: x["part"])
            wanted = head_length(conv_id)
            head = first_turns(sorted(base or [], key=lambda x: x["part"]))[:wanted]
            skipped = first_turns(parts)[:wanted]
            change = [(x - y) & _MASK for x, y in zip(fingerprint(head), fingerprint(skipped), strict=True)]
            before, earlier, shifts = 0, [0, 0], []
            length = len(head) + max(0, sum(x["turns"] for x in parts) - wanted)
            for part in parts:
                moved = [pow(b if before >= wanted else i, abs(before - wanted), 1 << 64) for b, i in zip(bases, inverses, strict=True)]
                c = [signed((e + x * m) & _MASK) for e, x, m in zip(earlier, change, moved, strict=True)]
                shifts.append({"part": part["part"], "c1": c[0], "c2": c[1], "skip": wanted - before, "deeper": len(head) - wanted + before})
                earlier = [(e * pow(b, part["turns"], 1 << 64) + a) & _MASK for e, b, a in zip(earlier, bases, unsigned(part), strict=True)]
                before += part["turns"]
            prefixes = [{"depth": 0, "f1": 0, "f2": 0, "p1": 0, "p2": 0, "digest": b"", "words": 0}]
            for depth in range(1, len(head) + 1):
                f1, f2 = map(signed, fingerprint(head[:depth]))
                last = prefixes[-1]
                turn = {"digest": head[depth - 1]["digest"], "words": head[depth - 1]["words"]}
                prefixes.append({"depth": depth, "f1": f1, "f2": f2, "p1": last["f1"], "p2": last["f2"], **turn})
            out.append({"conv_id": conv_id, "length": length, "shifts": shifts, "prefixes": prefixes})
        yield pa.RecordBatch.from_pylist(out, _REBUILT)

    return step


_REBUILT = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("length", pa.int64()),
        ("shifts", pa.list_(pa.struct([(x, pa.int64()) for x in ("part", "c1", "c2", "skip", "deeper")]))),
        ("prefixes", pa.list_(pa.struct([(x, pa.binary() if x == "digest" else pa.int64()) for x in ("depth", "f1", "f2", "p1", "p2", "digest", "words")]))),
    ]
)
_REBUILT_SQL = (
    "conv_id long, length long, shifts array<struct<part: long, c1: long, c2: long, skip: long, deeper: long>>, "
    "prefixes array<struct<depth: long, f1: long, f2: long, p1: long, p2: long, digest: binary, words: long>>"
)


def _own_prefixes(bases: list[int]):
    """Step that gives the rebuilt fingerprints of a conversation's own turns."""

    def step(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        column = lambda x: batch.column(x).to_numpy()
        at, turns = column("at"), _digests(batch.column("digest"))
        out = {x: batch.column(x) for x in ("conv_id", "depth", "digest", "words", "ends")}
        most = int(at.max())
        for lane, base in enumerate(bases):
            # Powers from a table if they are near, else one by one.
            powers = _powers(base, most)[at] if most < 1 << 22 else np.array([pow(base, int(x), 1 << 64) for x in at], np.uint64)
            own = column(f"a{lane + 1}").view(np.uint64) + column(f"c{lane + 1}").view(np.uint64) * powers
            out[f"f{lane + 1}"] = own.view(np.int64)
            out[f"p{lane + 1}"] = ((own - turns[:, lane]) * np.uint64(pow(base, -1, 1 << 64))).view(np.int64)
        names = ["conv_id", "depth", "f1", "f2", "p1", "p2", "digest", "words", "ends"]
        yield pa.RecordBatch.from_pydict({x: out[x] for x in names})

    return step


def _prefixes(conversations: DataFrame, attempt: int) -> DataFrame:
    """Every prefix of every rebuilt conversation, the empty one included."""
    bases = _bases(attempt)
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", role.alias("role"), text.alias("text"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    digest = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text"), 256))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    turns = turns.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", digest.alias("digest"), words.alias("words"))
    ship_package(conversations.sparkSession)
    turns = saved(
        turns.mapInArrow(_ordered(bases), "conv_id long, digest binary, words long, part long, at long, a1 long, a2 long"), "turns"
    )
    first = F.array_sort(F.collect_list(F.when(F.col("at") < HEADS, F.struct("at", "digest", "words"))))
    parts = turns.groupBy("conv_id", "part").agg(
        F.max("at").alias("turns"), F.max_by("a1", "at").alias("a1"), F.max_by("a2", "at").alias("a2"), first.alias("first")
    )
    whole = saved(
        parts.groupBy("conv_id").agg(F.collect_list(F.struct("part", "turns", "a1", "a2", "first")).alias("parts")), "conversations"
    )
    base = whole.where(F.col("conv_id") % FAMILY == 0).select(F.col("conv_id").alias("base_id"), F.col("parts").alias("base"))
    joined = whole.join(base, F.col("conv_id") - F.col("conv_id") % FAMILY == F.col("base_id"), "left").drop("base_id")
    rebuilt = saved(map_batches(joined, _rebuilt(bases), _REBUILT_SQL), "rebuilt")
    heads = rebuilt.select("conv_id", "length", F.explode("prefixes").alias("x")).select("conv_id", "x.*", "length")
    heads = heads.select("*", (F.col("depth") == F.col("length")).alias("ends")).drop("length")
    shifts = rebuilt.select("conv_id", "length", F.explode("shifts").alias("x")).select("conv_id", "length", "x.*")
    own = turns.join(shifts, ["conv_id", "part"]).where("at > skip").withColumn("depth", F.col("at") + F.col("deeper"))
    own = map_batches(own.withColumn("ends", F.col("depth") == F.col("length")), _own_prefixes(bases), _PREFIXES)
    return saved(heads.unionByName(own), "prefixes")


def _packed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ascending ids of each node, joined by commas, up to PACKED_IDS of them in a row."""
    for batch in batches:
        keys = np.stack([batch.column(x).to_numpy() for x in _NODE])
        ids = batch.column("conv_id").to_pylist()
        opens = np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)) if len(ids) else np.empty(0, bool)
        opens[::PACKED_IDS] = True
        cuts = np.flatnonzero(opens).tolist()
        texts = [",".join(map(str, ids[a:b])) for a, b in itertools.pairwise([*cuts, len(ids)])]
        columns = [pa.array(x[cuts]) for x in keys]
        yield pa.RecordBatch.from_arrays([*columns, pa.array([ids[i] for i in cuts], pa.int64()), pa.array(texts, pa.string())], [*_NODE, "first", "ids"])


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all ids of each node, from rows in order; only the running digest is held."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch.column(x).to_pylist() for x in [*_NODE, "ids"]), strict=True):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done, strict=True))), [*_NODE, "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], [*_NODE, "ends_sha256"])


def _end_digests(prefixes: DataFrame) -> DataFrame:
    order = [*_NODE, "conv_id"]
    ends = prefixes.where("ends").select(order)
    packed = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_packed_ids, "depth long, f1 long, f2 long, first long, ids string")
    return packed.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").mapInArrow(_hashed_ids, "depth long, f1 long, f2 long, ends_sha256 string")


def _below(owned: DataFrame) -> DataFrame:
    """For every prefix of a conversation, the sums of `leaf` and `saved` over it and its longer ones."""
    block = F.expr(f"depth div {BLOCK}")
    deeper = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    sums = owned.withColumn("block", block).select(
        "conv_id", "block", *_NODE, F.sum("leaf").over(deeper).alias("leaves"), F.sum("saved").over(deeper).alias("saved")
    )
    if (owned.agg(F.max("depth")).first()[0] or 0) < BLOCK:
        return sums
    later = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = owned.groupBy("conv_id", block.alias("block")).agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("more"))
    blocks = blocks.select("conv_id", "block", F.sum("leaf").over(later).alias("leaf"), F.sum("more").over(later).alias("more"))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return sums.join(blocks, ["conv_id", "block"]).select(*_NODE, plus("leaves", "leaf"), plus("saved", "more"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The trie of all rebuilt conversations, one row per node.

    `conversations` needs conv_id, turn, role and text; other columns are ignored. Turns are
    in order of turn (null first), equal ones of role and text; repeated rows are turns of
    their own. Null roles and texts are empty. Rows without conv_id are left out, and
    without any conversation there is no node, not even the root.

    Returns conv_id (the smallest member), depth, parent_conv_id (the parent's conv_id),
    n_convs (members), n_children, n_leaves (childless nodes in the subtree), saved_tokens
    (words of the subtree's turns that all members but one can take over) and ends_sha256
    (digest of the ids of members that end here, ascending, joined by commas).
    """
    for attempt in itertools.count():
        prefixes = _prefixes(conversations, attempt)
        same = [F.min(x) == F.max(x) for x in ("digest", "p1", "p2")]
        nodes = saved(
            prefixes.groupBy(*_NODE).agg(
                F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("p1").alias("p1"), F.first("p2").alias("p2"),
                F.first("words").alias("words"), (same[0] & same[1] & same[2]).alias("equal"),
            ),
            "nodes",
        )
        if nodes.where("not equal").isEmpty():
            break
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("p1").alias("f1"), F.col("p2").alias("f2"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), _NODE, "left").fillna(0, ["n_children"])
    nodes = saved(nodes, "nodes")
    # The nodes whose smallest member is the same conversation lie on its path, so each node's
    # subtree is summed along the paths of the conversations that own a part of it.
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    owned = prefixes.select("conv_id", *_NODE).join(own, ["conv_id", "depth"], "left").fillna(0, ["leaf", "saved"])
    below = _below(owned).groupBy(*_NODE).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("f1").alias("p1"), F.col("f2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(below, _NODE)
        .join(_end_digests(prefixes), _NODE, "left")
        .join(parents, ["depth", "p1", "p2"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
        )
    )


def conversation_trie(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of a corpus folder's conversations, one row per node."""
    return prefix_trie(spark.read.parquet(f"{folder}/conversations.parquet"))
