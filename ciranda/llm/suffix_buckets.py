"""Per-task routines for suffix-array deduplication: selecting suffixes, and sorting and comparing a bucket.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the position in its first half
with the lowest hash, and the *lead* is the half window that starts there. Equal windows have the same anchor and lead.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ciranda.llm.arrays import concat_ranges, find_run_starts

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITIONS_PER_STEP = 1 << 15


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's text index, position in that text, first and last window start, and lead hash.

    ``original`` is the index of the earliest anchor found to have identical windows, or else the anchor's own index.
    """

    text: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray
    lead_hash: np.ndarray
    original: np.ndarray


def max_anchor_offset(window_size: int) -> int:
    """Return the maximum offset of an anchor from the start of a window of ``window_size`` bytes."""
    return window_size // 2


def find_anchors(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Anchors:
    """Return the anchors of all windows that lie within one of the texts ``data[offsets[i]:offsets[i + 1]]``."""
    max_offset = max_anchor_offset(window_size)
    lead_size = window_size - max_offset
    padded = np.concatenate([data, np.zeros(window_size + 8, np.uint8)])
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    minimizers = _find_minimizers(words, len(data), max_offset + 1, min(lead_size, 8))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_run_starts(minimizers)] = is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    first = bounds[:-1]
    text_idx = np.searchsorted(offsets, first, side="right") - 1
    last = np.minimum(bounds[1:] - 1, offsets[text_idx + 1] - window_size)
    text_idx, first, last = (
        text_idx[first <= last],
        first[first <= last],
        last[first <= last],
    )

    positions = minimizers[first].astype(np.int64)
    hashes = _hash_substrings(words, positions, np.full(len(positions), lead_size))
    first_occurrences = _find_first_occurrences(
        words, first, last - first + window_size, hashes
    )
    base = offsets[text_idx]
    return Anchors(
        text_idx,
        positions - base,
        first - base,
        last - base,
        hashes.view(np.int64),
        first_occurrences,
    )


def _find_minimizers(
    words: np.ndarray, num_positions: int, width: int, hashed_bytes: int
) -> np.ndarray:
    """For each position, return the leftmost position with the lowest hash among it and the next ``width - 1``."""
    minimizers = np.empty(num_positions, np.uint32)
    for start in range(0, num_positions, _POSITIONS_PER_STEP):
        stop = min(start + _POSITIONS_PER_STEP, num_positions)
        hashes = (
            words[start : stop + width - 1] << 64 - 8 * hashed_bytes
        ) * _HASH_MULTIPLIER
        min_keys = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
            start, stop + width - 1, dtype=np.uint64
        )
        span = 1
        while span < width:
            step = min(span, width - span)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            span = span + step
        minimizers[start:stop] = min_keys
    return minimizers


def _tokens(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield successive 8-byte tokens of the given substrings, zero-padded past the end of each."""
    for offset in range(0, sizes.max(initial=0), 8):
        excess_bytes = np.clip(offset + 8 - sizes, 0, 8).astype(np.uint64)
        yield words[starts + np.minimum(offset, sizes)] << 8 * excess_bytes


def _hash_substrings(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    hashes = sizes.astype(np.uint64) * _HASH_MULTIPLIER
    for token in _tokens(words, starts, sizes):
        hashes = (hashes ^ hashes >> 29 ^ token ^ token >> 32) * _HASH_MULTIPLIER
    return hashes


def _find_first_occurrences(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, lead_hashes: np.ndarray
) -> np.ndarray:
    """Map each substring to the index of the first with the same hash if their bytes match, or else to its own."""
    _, inverse, counts = np.unique(lead_hashes, return_inverse=True, return_counts=True)
    candidates = np.flatnonzero(counts[inverse] > 1)
    starts = starts[candidates]
    sizes = sizes[candidates]
    _, first_idx, inverse = np.unique(
        _hash_substrings(words, starts, sizes), return_index=True, return_inverse=True
    )
    first_idx = first_idx[inverse]
    is_match = sizes == sizes[first_idx]
    for token in _tokens(words, starts, sizes):
        is_match &= token == token[first_idx]
    first_occurrences = np.arange(len(lead_hashes))
    first_occurrences[candidates[is_match]] = candidates[first_idx[is_match]]
    return first_occurrences


def pack_sortable_tokens(rows: np.ndarray) -> np.ndarray:
    """Pack rows of bytes into rows of 8-byte tokens, preserving their sort order."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    return padded.view(">u8").astype(np.uint64)


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows, using Bentley and Sedgewick's three-way radix quicksort.

    All unsorted ranges are partitioned around their pivots at once. Only the equal partition moves to the next token.
    """
    order = np.arange(len(tokens))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(tokens)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < tokens.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = concat_ranges(starts, sizes)
        row_ids = order[positions]
        keys = tokens[row_ids, np.repeat(depths, sizes)]
        pivots = np.repeat(tokens[order[starts + rng.integers(sizes)], depths], sizes)
        partition_ids = (
            np.repeat(3 * np.arange(len(sizes)), sizes)
            + (keys >= pivots)
            + (keys > pivots)
        )
        order[positions] = row_ids[np.argsort(partition_ids, kind="stable")]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


class SortedStrings:
    """Suffix-array index over rows of bytes, holding the rank and longest common prefix (LCP) arrays."""

    def __init__(self, rows: np.ndarray):
        order = multikey_quicksort(pack_sortable_tokens(rows))
        self._rank = np.argsort(order)
        sorted_rows = rows[order]
        mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
        mismatches[1:, :-1] = sorted_rows[1:] != sorted_rows[:-1]
        self._common = mismatches.argmax(axis=1)

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return the 0-based dense rank of each row's first ``prefix_length`` bytes."""
        dense_ranks = np.cumsum(self._common < prefix_length)
        return (dense_ranks - dense_ranks[0])[self._rank]


class SuffixBucket:
    """A range of the sorted suffixes, each with the preceding bytes that its windows cover.

    Row ``i`` holds ``data[offsets[i]:offsets[i + 1]]``, the bytes of all its windows, with the anchor at
    ``anchor_offsets[i]``. After ``compare``, its duplicate windows start from ``most[i]`` to ``least[i]`` bytes
    before the anchor; ``most[i]`` is -1 if there are none.
    """

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        anchor_offsets: np.ndarray,
        window_size: int,
    ):
        self._length = window_size
        self._reach = max_anchor_offset(window_size)
        self._max_backs = anchor_offsets
        self._min_backs = anchor_offsets - (np.diff(offsets) - window_size)
        padded = np.concatenate(
            [np.zeros(self._reach, np.uint8), data, np.zeros(window_size, np.uint8)]
        )
        self._rows = sliding_window_view(padded, self._reach + window_size)[
            offsets[:-1] + anchor_offsets
        ]
        columns = np.arange(-self._reach, window_size)
        self._rows *= (columns >= -anchor_offsets[:, None]) & (
            columns < (window_size - self._min_backs)[:, None]
        )
        self.most = np.full(len(anchor_offsets), -1)
        self.least = np.full(len(anchor_offsets), window_size)

    def compare(self) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Mark duplicate windows within the bucket, and yield those that may have a duplicate in another bucket.

        Two windows with the same anchor offset are equal when their dense ranks match on both sides of the anchor.
        A window can have a duplicate in another bucket only if its bytes from the anchor onwards are a prefix of this
        bucket's first or last suffix. Each such window is yielded once, in (row indices, anchor offset, bytes) tuples.
        """
        right_index = SortedStrings(self._rows[:, self._reach :])
        left_index = SortedStrings(self._rows[:, : self._reach][:, ::-1])
        for offset in range(self._reach + 1):
            row_ids = np.flatnonzero(
                (self._min_backs <= offset) & (offset <= self._max_backs)
            )
            right_ranks = right_index.classes(self._length - offset)
            window_keys = (
                right_ranks[row_ids] * len(right_ranks)
                + left_index.classes(offset)[row_ids]
            )
            order = np.argsort(window_keys)
            row_ids = row_ids[order]
            run_starts = find_run_starts(window_keys[order])
            counts = np.diff(run_starts, append=len(row_ids))
            duplicates = row_ids[np.repeat(counts > 1, counts)]
            self.most[duplicates], self.least[duplicates] = offset, np.minimum(
                self.least[duplicates], offset
            )

            distinct = row_ids[run_starts]
            boundary_ids = distinct[
                (right_ranks[distinct] == 0)
                | (right_ranks[distinct] == right_ranks.max())
            ]
            if len(boundary_ids):
                yield boundary_ids, offset, self._rows[
                    boundary_ids,
                    self._reach - offset : self._reach - offset + self._length,
                ]
