"""Minimizer-based sampling of the suffixes needed to find all long repeated substrings.

A *window* is any substring of a fixed byte length. Its *key* is its minimizer: the substring one third as long
with the smallest hash. Equal windows therefore have the same key at the same offset. Only suffixes that start at a
key are sampled, about one in 35 for 100-byte windows. Each represents the windows that selected its key: its
``length`` extends to the end of the last window, and its ``lead`` is the left context back to the start of the first.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from postingmill.llm.tasks import changes, batch_by_size, concat_ranges

POSITION_FIELDS = [("doc_id", "<i8"), ("variant", "<i8"), ("start", "<i4")]
HEADER_DTYPE = np.dtype(
    [*POSITION_FIELDS, ("length", "<i2"), ("lead", "<i2"), ("shared", "<i2")]
)

_PIECE_BYTES = 64 << 10
_MULTIPLIER = 0x9E3779B97F4A7C15
_OFFSET_BITS = 18


@dataclass(frozen=True)
class Suffixes:
    """Parallel arrays of suffix headers, key hashes and byte rows (the padded suffix and its reversed lead)."""

    heads: np.ndarray
    keys: np.ndarray
    rows: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "Suffixes":
        return Suffixes(self.heads[index], self.keys[index], self.rows[index])


@dataclass(frozen=True)
class SuffixSampler:
    """Sampler of suffixes that start at minimizers.

    Each window whose key is in ``hot_keys``, which must be sorted, becomes its own suffix, keyed by the whole window.
    """

    window: int
    hot_keys: np.ndarray

    @property
    def key_length(self) -> int:
        return max(1, self.window // 3)

    @property
    def max_lead(self) -> int:
        return self.window - self.key_length

    def batches(
        self, excerpts: Iterable[tuple], batch_size: int, with_bytes: bool
    ) -> Iterator[Suffixes]:
        """Yield batches of about ``batch_size`` suffixes from ``(doc_id, variant, offset, data)`` rows."""
        overlap = self.window - 1
        chunks = (
            (
                doc_id,
                variant,
                offset + start,
                data[start : start + _PIECE_BYTES + overlap],
            )
            for doc_id, variant, offset, data in excerpts
            for start in range(0, len(data) - overlap, _PIECE_BYTES)
        )
        sampled = (
            self._choose(batch, with_bytes)
            for batch in batch_by_size(
                chunks, lambda chunk: len(chunk[3]), _PIECE_BYTES
            )
        )
        for parts in batch_by_size(sampled, lambda part: len(part.heads), batch_size):
            yield Suffixes(
                *(
                    np.concatenate(arrays)
                    for arrays in zip(*(vars(part).values() for part in parts))
                )
            )

    def _choose(self, chunks: list[tuple], with_bytes: bool) -> Suffixes:
        doc_ids, variants, offsets, texts = zip(*chunks)
        data = np.frombuffer(
            b"".join([bytes(self.max_lead), *texts, bytes(self.window)]), np.uint8
        )
        sizes = np.array([len(text) for text in texts])
        chunk_starts = self.max_lead + np.cumsum(sizes) - sizes
        window_starts = concat_ranges(chunk_starts, sizes - self.window + 1)

        # Pack the offset into the low bits so a single minimum gives the smallest hash and its leftmost position.
        hashes = _rolling_hashes(data, self.key_length)
        packed = hashes & -(1 << _OFFSET_BITS) | np.arange(len(hashes))
        minimizers = _reduce_sliding_windows(
            packed, self.max_lead + 1, lambda left, right, _: np.minimum(left, right)
        )[window_starts]
        boundaries = np.flatnonzero(changes(minimizers))
        first, last = (
            window_starts[boundaries],
            window_starts[np.append(boundaries[1:], len(window_starts)) - 1],
        )
        starts = minimizers[boundaries] % (1 << _OFFSET_BITS)
        keys = _mix_bits(hashes[starts])

        is_hot = self.hot_keys.searchsorted(keys, "right") > self.hot_keys.searchsorted(
            keys
        )
        if is_hot.any():
            hot_windows = concat_ranges(first[is_hot], (last - first + 1)[is_hot])
            keys = np.append(
                keys[~is_hot],
                _mix_bits(_rolling_hashes(data, self.window)[hot_windows]),
            )
            starts, first, last = (
                np.append(values[~is_hot], hot_windows)
                for values in (starts, first, last)
            )

        chunk_idx = chunk_starts.searchsorted(first, "right") - 1
        headers = np.zeros(len(starts), HEADER_DTYPE)
        headers["doc_id"], headers["variant"] = (
            np.array(doc_ids)[chunk_idx],
            np.array(variants)[chunk_idx],
        )
        headers["start"] = starts + (np.array(offsets) - chunk_starts)[chunk_idx]
        headers["length"], headers["lead"] = last + self.window - starts, starts - first
        return Suffixes(
            headers,
            keys,
            (
                self._rows(data, starts, headers)
                if with_bytes
                else np.empty((len(headers), 0))
            ),
        )

    def _rows(
        self, data: np.ndarray, starts: np.ndarray, headers: np.ndarray
    ) -> np.ndarray:
        suffix_bytes = sliding_window_view(data, self.window)[starts] * below(
            headers["length"], self.window
        )
        lead_bytes = sliding_window_view(data, self.max_lead)[
            starts - self.max_lead, ::-1
        ]
        # Insert the length before the lead so a suffix sorts before a longer one that extends it with zero bytes.
        length_bytes = headers["length"].astype(">i2").view(np.uint8).reshape(-1, 2)
        return np.hstack(
            [
                suffix_bytes,
                length_bytes,
                lead_bytes * below(headers["lead"], self.max_lead),
            ]
        )


def below(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask with ``width`` columns that selects the first ``lengths[i]`` entries of row ``i``."""
    return np.arange(width, dtype=lengths.dtype) < lengths[:, None]


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of the ``length`` bytes starting at each offset."""
    mixed = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(_MULTIPLIER)
    hashes = _reduce_sliding_windows(
        mixed,
        length,
        lambda left, right, step: left * np.uint64(pow(_MULTIPLIER, step, 2**64))
        + right,
    )
    return hashes.view(np.int64)


def _mix_bits(hashes: np.ndarray) -> np.ndarray:
    """XOR the well-distributed high bits of a polynomial hash into its weaker low bits."""
    return hashes ^ (hashes >> 32 & 0xFFFFFFFF)


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], step)
        covered += step
    return values
