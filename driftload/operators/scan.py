"""Ordered state scans over bounded groups, run inside Arrow-batched tasks.

Deciding where a record starts in a delimited file is a left-to-right state
machine: a line break ends a record only outside a quoted field. Each line (or
chunk of lines) is therefore summarised as a transition between three states --
outside a quote (0), inside a quote (1), malformed (2, absorbing) -- together with
how many records start in it. Transitions compose associatively, so the scan runs
in three bounded levels: lines within a chunk, chunks within a block, blocks
within a file. No task ever holds more than one chunk of lines or one file's
block summaries, however large a single file is.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Executors receive these functions by value, so they run without this package
# being installed on the cluster.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTSIDE, INSIDE, MALFORMED = 0, 1, 2


def prefix_states(out0, out1, cnt0, cnt1, entry: int):
    """Run the transitions of ordered elements from `entry`.

    ``out0[i]``/``out1[i]`` is the state after element i when it is entered
    outside/inside a quote; ``cnt0[i]``/``cnt1[i]`` the records it starts then.
    Returns, per element, the state it is entered in and the records started
    before it, plus the final state and total records.
    """
    n = len(out0)
    entered = np.empty(n, dtype=np.int32)
    identity = (out0 == OUTSIDE) & (out1 == INSIDE)
    state, prev = entry, 0
    for p in np.flatnonzero(~identity).tolist():
        entered[prev : p + 1] = state
        if state == MALFORMED:
            prev = p + 1
            break
        state = int(out0[p]) if state == OUTSIDE else int(out1[p])
        prev = p + 1
    entered[prev:] = state
    started = np.where(entered == OUTSIDE, cnt0, np.where(entered == INSIDE, cnt1, 0)).astype(np.int64)
    running = np.cumsum(started)
    before = running - started
    total = int(running[-1]) if n else 0
    return entered, before, state, total


def _ints(table: pa.Table, name: str, dtype=np.int64):
    return table.column(name).to_numpy().astype(dtype)


def summarise_chunk(table: pa.Table) -> pa.Table:
    """Summarise one chunk of lines as transitions for both entry states.

    Input columns: archive_id, member, chunk, line_no, sub, fo, fq, starts.
    Output: one row with the chunk's exit state and record count when entered
    outside (_0) and inside (_1) a quote.
    """
    order = pc.sort_indices(table, sort_keys=[("line_no", "ascending"), ("sub", "ascending")])
    t = table.take(order)
    n = t.num_rows
    fo, fq = _ints(t, "fo", np.int32), _ints(t, "fq", np.int32)
    starts = _ints(t, "starts")
    zeros = np.zeros(n, dtype=np.int64)
    _, _, f0, n0 = prefix_states(fo, fq, starts, zeros, OUTSIDE)
    _, _, f1, n1 = prefix_states(fo, fq, starts, zeros, INSIDE)
    return pa.table(
        {
            "archive_id": t.column("archive_id").slice(0, 1),
            "member": t.column("member").slice(0, 1),
            "chunk": t.column("chunk").slice(0, 1),
            "exit_0": pa.array([f0], pa.int32()),
            "exit_1": pa.array([f1], pa.int32()),
            "count_0": pa.array([n0], pa.int64()),
            "count_1": pa.array([n1], pa.int64()),
        }
    )


def locate_records(table: pa.Table) -> pa.Table:
    """Assign every line of one chunk to its record, given the chunk's entry state.

    Input columns: archive_id, member, chunk, line_no, sub, text, fo, fq, starts,
    chunk_entered, chunk_before. Output: the lines that belong to a record, in
    file order, with record_no (counted across the whole file), whether the line
    starts its record, and whether the record is that single line.
    """
    order = pc.sort_indices(table, sort_keys=[("line_no", "ascending"), ("sub", "ascending")])
    t = table.take(order)
    n = t.num_rows
    fo, fq = _ints(t, "fo", np.int32), _ints(t, "fq", np.int32)
    starts = _ints(t, "starts")
    entry = int(t.column("chunk_entered")[0].as_py()) if n else OUTSIDE
    base = int(t.column("chunk_before")[0].as_py()) if n else 0
    entered, before, _, _ = prefix_states(fo, fq, starts, np.zeros(n, dtype=np.int64), entry)
    is_start = (entered == OUTSIDE) & (starts == 1)
    keep = is_start | (entered == INSIDE)
    record_no = base + before + is_start.astype(np.int64)
    idx = pa.array(np.flatnonzero(keep))
    return pa.table(
        {
            "archive_id": t.column("archive_id").take(idx),
            "member": t.column("member").take(idx),
            "line_no": t.column("line_no").take(idx),
            "sub": t.column("sub").take(idx),
            "text": t.column("text").take(idx),
            "record_no": pa.array(record_no[keep], pa.int64()),
            "single_line": pa.array((is_start & (fo == OUTSIDE))[keep], pa.bool_()),
        }
    )


def scan_lines(table: pa.Table) -> pa.Table:
    """Scan one chunk of lines for both possible entry states.

    Input columns: archive_id, member, chunk, line_no, sub, text, fo, fq, starts.
    Output: the same lines in file order with, for entry outside (_0) and inside
    (_1) a quote, the state each line is entered in and the records started
    before it, plus the chunk's exit state and record count for both entries.
    """
    order = pc.sort_indices(table, sort_keys=[("line_no", "ascending"), ("sub", "ascending")])
    t = table.take(order)
    n = t.num_rows
    fo, fq = _ints(t, "fo", np.int32), _ints(t, "fq", np.int32)
    starts = _ints(t, "starts")
    zeros = np.zeros(n, dtype=np.int64)
    e0, b0, f0, n0 = prefix_states(fo, fq, starts, zeros, OUTSIDE)
    e1, b1, f1, n1 = prefix_states(fo, fq, starts, zeros, INSIDE)
    return pa.table(
        {
            "archive_id": t.column("archive_id"),
            "member": t.column("member"),
            "chunk": t.column("chunk"),
            "line_no": t.column("line_no"),
            "sub": t.column("sub"),
            "text": t.column("text"),
            "fo": pa.array(fo, pa.int32()),
            "starts": pa.array(starts, pa.int64()),
            "entered_0": pa.array(e0, pa.int32()),
            "entered_1": pa.array(e1, pa.int32()),
            "before_0": pa.array(b0, pa.int64()),
            "before_1": pa.array(b1, pa.int64()),
            "exit_0": pa.array(np.full(n, f0), pa.int32()),
            "exit_1": pa.array(np.full(n, f1), pa.int32()),
            "count_0": pa.array(np.full(n, n0), pa.int64()),
            "count_1": pa.array(np.full(n, n1), pa.int64()),
        }
    )


def scan_chunks(table: pa.Table) -> pa.Table:
    """Scan the chunk summaries of one block for both possible entry states.

    Input: archive_id, member, block, chunk, exit_0, exit_1, count_0, count_1.
    Output per chunk: its entry state and records before it within the block for
    both block entries, plus the block's exit states and record counts.
    """
    t = table.take(pc.sort_indices(table, sort_keys=[("chunk", "ascending")]))
    n = t.num_rows
    out0, out1 = _ints(t, "exit_0", np.int32), _ints(t, "exit_1", np.int32)
    c0, c1 = _ints(t, "count_0"), _ints(t, "count_1")
    e0, b0, f0, n0 = prefix_states(out0, out1, c0, c1, OUTSIDE)
    e1, b1, f1, n1 = prefix_states(out0, out1, c0, c1, INSIDE)
    return pa.table(
        {
            "archive_id": t.column("archive_id"),
            "member": t.column("member"),
            "block": t.column("block"),
            "chunk": t.column("chunk"),
            "entered_0": pa.array(e0, pa.int32()),
            "entered_1": pa.array(e1, pa.int32()),
            "before_0": pa.array(b0, pa.int64()),
            "before_1": pa.array(b1, pa.int64()),
            "exit_0": pa.array(np.full(n, f0), pa.int32()),
            "exit_1": pa.array(np.full(n, f1), pa.int32()),
            "count_0": pa.array(np.full(n, n0), pa.int64()),
            "count_1": pa.array(np.full(n, n1), pa.int64()),
        }
    )


def scan_blocks(table: pa.Table) -> pa.Table:
    """Resolve the blocks of one file, which starts outside a quote.

    Input: archive_id, member, block, exit_0, exit_1, count_0, count_1.
    Output per block: the state it is entered in, the records before it, and the
    file's final state and record count.
    """
    t = table.take(pc.sort_indices(table, sort_keys=[("block", "ascending")]))
    n = t.num_rows
    out0, out1 = _ints(t, "exit_0", np.int32), _ints(t, "exit_1", np.int32)
    c0, c1 = _ints(t, "count_0"), _ints(t, "count_1")
    entered, before, final, total = prefix_states(out0, out1, c0, c1, OUTSIDE)
    return pa.table(
        {
            "archive_id": t.column("archive_id"),
            "member": t.column("member"),
            "block": t.column("block"),
            "block_entered": pa.array(entered, pa.int32()),
            "block_before": pa.array(before, pa.int64()),
            "final_state": pa.array(np.full(n, final), pa.int32()),
            "records": pa.array(np.full(n, total), pa.int64()),
        }
    )
