"""Re-Pair compression of one shard of token ids (Larsson and Moffat, "Off-Line Dictionary-Based Compression")."""

from typing import NamedTuple

import numpy as np

from ciranda.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts

# A rule stores two symbols and a length, so it breaks even at three occurrences and saves space from four.
MIN_PAIR_FREQUENCY = 3


class Grammar(NamedTuple):
    """A straight-line grammar. Symbol ``s`` is either token id ``terminals[s]`` or rule ``s - len(terminals)``."""

    terminals: np.ndarray
    left: np.ndarray
    right: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, using the expansion lengths to skip rules outside the range."""
        n_terminals = len(self.terminals)
        lengths = np.concatenate(
            [np.ones(n_terminals, np.int64), self.expansion_lengths]
        )
        offsets = lengths_to_offsets(lengths[self.sequence])
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        ids = np.empty(max(stop - start, 0), self.terminals.dtype)
        symbols = self.sequence
        positions = offsets[:-1] - start
        while len(symbols) and len(ids):
            if len(ids) < offsets[-1]:
                in_range = (positions < len(ids)) & (positions + lengths[symbols] > 0)
                symbols = symbols[in_range]
                positions = positions[in_range]
            terminal_idx = np.flatnonzero(symbols < n_terminals)
            rule_idx = np.flatnonzero(symbols >= n_terminals)
            ids[positions[terminal_idx]] = self.terminals[symbols[terminal_idx]]
            rules = symbols[rule_idx] - n_terminals
            positions = positions[rule_idx]
            left = self.left[rules]
            symbols = np.concatenate([left, self.right[rules]])
            positions = np.concatenate([positions, positions + lengths[left]])
        return ids


def compress(ids: np.ndarray, min_frequency: int = MIN_PAIR_FREQUENCY) -> Grammar:
    """Repeatedly replace frequent adjacent pairs with new symbols until no pair occurs ``min_frequency`` times.

    Each pass replaces every occurrence that is more frequent than the two pairs it overlaps. This preserves
    most-frequent-first order among overlapping pairs, and takes a few dozen passes instead of one per rule.
    """
    is_present = np.bincount(ids) > 0
    terminals = np.flatnonzero(is_present).astype(ids.dtype)
    sequence = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    lengths = np.ones(len(terminals), np.int64)
    left = right = np.empty(0, np.int64)
    # Existing pairs never gain occurrences, so each pass recounts only frequent pairs and those with a new symbol.
    active = np.ones(len(sequence), bool)
    while True:
        positions, pair_ids, counts = _find_frequent_pairs(
            sequence, np.flatnonzero(active[:-1]), len(lengths), min_frequency
        )
        if not len(positions):
            return Grammar(terminals, left, right, lengths[len(terminals) :], sequence)
        priority = np.zeros(len(sequence), np.int32)
        priority[positions] = (
            np.argsort(
                np.argsort(counts << 32 | _pseudorandom_tie_breakers(len(counts)))
            )[pair_ids]
            + 1
        )
        selected = _local_maxima(priority)

        rule_starts = np.full(len(counts) + 1, -1)
        rule_starts[priority[selected]] = selected
        new_symbols = len(lengths) - 1 + np.cumsum(rule_starts >= 0)
        rule_starts = rule_starts[rule_starts >= 0]
        left = np.concatenate([left, sequence[rule_starts]])
        right = np.concatenate([right, sequence[rule_starts + 1]])
        lengths = np.concatenate(
            [
                lengths,
                lengths[sequence[rule_starts]] + lengths[sequence[rule_starts + 1]],
            ]
        )

        sequence[selected] = new_symbols[priority[selected]]
        active = priority > 0
        active[selected - 1] = True
        keep = np.ones(len(sequence), bool)
        keep[selected + 1] = False
        # Boolean masking is faster than integer indexing when nearly all elements are kept.
        keep = keep if 50 * len(selected) < len(keep) else np.flatnonzero(keep)
        sequence, active = sequence[keep], active[keep]


def _find_frequent_pairs(
    sequence: np.ndarray, positions: np.ndarray, n_symbols: int, min_frequency: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``positions`` where a frequent pair starts, the pair id at each position, and each pair's count."""
    keys = sequence.take(positions).astype(np.int64) * n_symbols + sequence[1:].take(
        positions
    )
    position_bits = len(sequence).bit_length()
    if (n_symbols * n_symbols).bit_length() + position_bits < 64:
        # Sorting packed values is several times faster than argsort.
        packed = np.sort(keys << position_bits | positions)
        keys = packed >> position_bits
        positions = packed & ((1 << position_bits) - 1)
    else:
        order = np.argsort(keys)
        keys, positions = keys[order], positions[order]
    run_starts = find_run_starts(keys)
    counts = np.diff(run_starts, append=len(keys))
    frequent_idx = np.flatnonzero(counts >= min_frequency)
    run_starts = run_starts[frequent_idx]
    counts = counts[frequent_idx]
    return (
        positions[concat_ranges(run_starts, counts)],
        np.repeat(np.arange(len(counts)), counts),
        counts,
    )


def _pseudorandom_tie_breakers(count: int) -> np.ndarray:
    """Return hashed tie-breakers, so that a long repeat of equally frequent pairs shrinks by a third per pass."""
    hashes = np.arange(count, dtype=np.uint32) * np.uint32(0x9E3779B1)
    return ((hashes ^ hashes >> 15) * np.uint32(0x85EBCA6B)).astype(np.int64)


def _local_maxima(priority: np.ndarray) -> np.ndarray:
    """Return the positions with no higher-priority neighbour.

    A run of one symbol produces adjacent maxima. Only every other one is kept, so that pairs do not overlap.
    """
    is_peak = priority > 0
    is_peak[1:] &= priority[1:] >= priority[:-1]
    is_peak[:-1] &= priority[:-1] >= priority[1:]
    adjacent = np.flatnonzero(is_peak[1:] & is_peak[:-1]) + 1
    run_starts = find_run_starts(adjacent - np.arange(len(adjacent)))
    is_peak[adjacent] = (
        concat_ranges(
            np.zeros_like(run_starts), np.diff(run_starts, append=len(adjacent))
        )
        % 2
        == 1
    )
    return np.flatnonzero(is_peak)
