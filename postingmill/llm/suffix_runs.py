"""Longest common prefix (LCP) lengths, front coding and loser-tree merging for sorted runs of byte strings."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np

_EXHAUSTED = -1


def to_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Convert a byte matrix to one sortable, fixed-width byte string per row."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the LCP length between each row of a byte matrix and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), dtype=bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_code(
    rows: np.ndarray, lengths: np.ndarray, run_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Front-code sorted, padded strings.

    Returns each string's LCP length with its predecessor in the run, and the concatenated remaining bytes.
    """
    lcps = np.minimum(
        common_prefix_lengths(rows), np.minimum(lengths, np.roll(lengths, 1))
    ).astype(lengths.dtype)
    lcps[run_starts] = 0
    columns = np.arange(rows.shape[1], dtype=lengths.dtype)
    return lcps, rows[(columns >= lcps[:, None]) & (columns < lengths[:, None])]


def merge_runs(
    tails: bytes, lengths: np.ndarray, run_lcps: np.ndarray, run_sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge concatenated, front-coded runs of non-empty strings using an LCP-aware loser tree.

    Returns the string indexes in sorted order and each string's LCP length with its predecessor.

    Each node stores the loser of its last comparison and that loser's LCP with the winner. The candidate moving up
    the tree tracks its LCP with the same winner, initially taken from its front coding. The string with the longer
    LCP wins without a byte comparison. Bytes are compared only when the LCPs are equal, starting at that offset.
    """
    num_runs = len(run_sizes)
    tail_offsets = [0, *np.cumsum(lengths - run_lcps, dtype=np.int64).tolist()]
    run_lcps = run_lcps.tolist()
    run_ends = list(accumulate(run_sizes))
    paths = [
        [leaf >> level for level in range(1, leaf.bit_length())]
        for leaf in range(num_runs, 2 * num_runs)
    ]

    # Start each run with an empty sentinel. Sentinels all tie, so the initial tree needs no comparisons.
    current = [b""] * num_runs
    cursors = [end - size - 1 for end, size in zip(run_ends, run_sizes)]
    losers = [_leftmost_run(2 * node + 1, num_runs) for node in range(num_runs)]
    loser_lcps = [0] * num_runs
    run, lcp = _leftmost_run(1, num_runs), 0

    order, merged_lcps = [], []
    while lcp != _EXHAUSTED:
        order.append(cursors[run])
        merged_lcps.append(lcp)
        idx = cursors[run] = cursors[run] + 1
        if idx < run_ends[run]:
            lcp = run_lcps[idx]
            current[run] = (
                current[run][:lcp] + tails[tail_offsets[idx] : tail_offsets[idx + 1]]
            )
        else:
            lcp = _EXHAUSTED
        for node in paths[run]:
            node_lcp = loser_lcps[node]
            if node_lcp < lcp:
                continue
            if node_lcp > lcp:
                loser_lcps[node], lcp = lcp, node_lcp
                losers[node], run = run, losers[node]
            elif lcp != _EXHAUSTED:
                candidate = current[run]
                stored = current[losers[node]]
                try:
                    while candidate[node_lcp] == stored[node_lcp]:
                        node_lcp += 1
                    is_greater = candidate[node_lcp] > stored[node_lcp]
                except IndexError:
                    is_greater = len(candidate) > len(stored)
                loser_lcps[node] = node_lcp
                if is_greater:
                    losers[node], run = run, losers[node]
    return np.array(order[num_runs:], dtype=np.int64), np.array(
        merged_lcps[num_runs:], dtype=np.int32
    )


def _leftmost_run(node: int, num_runs: int) -> int:
    while node < num_runs:
        node *= 2
    return node - num_runs
