"""Byte-level BPE encoding and decoding as a tree reduction.

Encodings form a monoid: joining the encodings of two adjacent strings gives the encoding of their concatenation.
Each match of the split pattern is therefore recursively halved into short leaves, which are encoded directly and
then joined bottom-up. A task processes all its uncached words together, one tree level at a time.

A join re-encodes only a window around the boundary. A token sequence is the encoding of its bytes exactly when every
adjacent pair is the encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization"). When
re-encoding leaves the window's first and last tokens unchanged, every pair inside it, across its edges and outside
it meets that condition, so no other token can change. Until then the window grows on the side that changed.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from ciranda.llm.arrays import (
    to_binary_array,
    split_by_size,
    flatten_bytes,
    apply_in_batches,
    lengths_to_offsets,
    concat_ranges,
)
from ciranda.llm.chunks import SPLIT_PATTERN, TOKEN_ID_DTYPE, ChunkCache
from ciranda.llm.corpus import text_or_empty
from ciranda.llm.split_pattern import as_tiktoken_reads

LEAF_BYTES = 12

_NO_MERGE = 2**31 - 1
_ENCODE_BYTES = 3 << 20
_TREE_BYTES = 1 << 17
# Vectorized merging is quadratic in the window length, so longer windows are merged with a heap.
_ARRAY_WINDOW_BYTES = 96


def load_ranks(path: Path) -> dict[bytes, int]:
    """Load the token-to-rank mapping from a file with a base64 token and its rank on each line."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode_documents(
    docs: DataFrame, ranks: Mapping[bytes, int], leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Add or replace ``token_ids`` with the token ids of the full text, as little-endian unsigned 32-bit integers.

    ``ranks`` must contain all 256 single bytes. Merges of equal rank are applied leftmost first, and there are no
    special tokens. Null or empty text produces no ids. Rows are encoded independently, without a shuffle, so duplicate
    rows, other columns and an empty table pass through. Memory usage scales with the longest text.
    """
    tokens = _build_token_table(ranks)
    merges = _build_merge_table(ranks)
    pattern = as_tiktoken_reads(SPLIT_PATTERN)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = ChunkCache()
        encoder = _TreeEncoder(tokens, merges, pattern, leaf_bytes)
        for texts in batches:
            yield to_binary_array(*cache.encode(texts, encoder.encode_chunks))

    return docs.withColumn(
        "token_ids", apply_in_batches(text_or_empty(), encode, "binary", _ENCODE_BYTES)
    )


def decode_documents(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add or replace ``decoded`` with the bytes for ``token_ids``. Null decodes to empty bytes; unknown ids raise."""
    tokens = _build_token_table(ranks)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            data, offsets = flatten_bytes(packed)
            leaves = tokens.take(data.view(TOKEN_ID_DTYPE))
            if leaves.null_count:
                raise ValueError("token_ids holds an id that the vocabulary lacks")
            yield _concatenate_leaves(
                leaves, np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
            )

    return encoded.withColumn(
        "decoded", apply_in_batches(coalesce("token_ids", lit(b"")), decode, "binary")
    )


def _concatenate_leaves(
    leaves: pa.Array, counts: np.ndarray, fan_in: int = 16
) -> pa.Array:
    """Concatenate each text's ``counts`` leaves level by level. They are contiguous, so this only drops offsets."""
    data, offsets = flatten_bytes(leaves)
    while counts.max() > 1:
        parents = -(-counts // fan_in)
        first_children = np.repeat(
            lengths_to_offsets(counts)[:-1], parents
        ) + fan_in * concat_ranges(np.zeros_like(parents), parents)
        offsets = np.append(offsets[first_children], len(data))
        counts = parents
    return to_binary_array(data, offsets[lengths_to_offsets(counts)])


def _build_token_table(ranks: Mapping[bytes, int]) -> pa.Array:
    by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
    )


def _build_merge_table(ranks: Mapping[bytes, int]) -> pd.Series:
    """Map each mergeable token pair, packed as ``left_id << 32 | right_id``, to the id of the merged token."""
    merges = {
        ranks[token[:split]] << 32 | ranks[token[split:]]: rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }
    return pd.Series(merges, dtype=np.int64)


class _TreeEncoder:
    """Vectorized BPE encoder that tracks the id and start offset of the token covering each byte."""

    def __init__(
        self, tokens: pa.Array, merges: pd.Series, pattern: str, leaf_bytes: int
    ):
        self._tokens = tokens
        self._token_bytes = pc.binary_length(tokens).fill_null(0).to_numpy()
        single_bytes = pc.index_in(
            pa.array([bytes([value]) for value in range(256)]), tokens
        )
        self._byte_ids = single_bytes.to_numpy().astype(np.int64)
        self._pairs = merges.index
        self._merged = np.append(merges.to_numpy(), _NO_MERGE)
        self._merge_of = dict(zip(merges.index.tolist(), merges.tolist(), strict=True))
        self._leaf_bytes = leaf_bytes
        self._split = regex.compile(pattern).findall

    def encode_chunks(self, chunks: pa.Array) -> pa.Array:
        batch_ranges = split_by_size(pc.binary_length(chunks).to_numpy(), _TREE_BYTES)
        return pa.concat_arrays(
            [self._encode_run(chunks[start:end]) for start, end in batch_ranges]
        )

    def _encode_run(self, chunks: pa.Array) -> pa.Array:
        words = chunks.cast(pa.string()).to_numpy(zero_copy_only=False)
        pieces = pa.array(
            list(chain.from_iterable(map(self._split, words))), pa.string()
        ).cast(pa.binary())
        self._data, offsets = flatten_bytes(pieces)
        self._token_at, self._start_at = np.empty((2, len(self._data)), np.int64)
        starts, ends = offsets[:-1], offsets[1:]

        # A piece found in the vocabulary becomes a single token, regardless of what its merges would produce.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        self._place(vocab_ids[vocab_ids >= 0], starts[vocab_ids >= 0])
        self._encode_halves(starts[vocab_ids < 0], ends[vocab_ids < 0])

        token_starts = np.flatnonzero(self._start_at == np.arange(len(self._data)))
        chunk_offsets = np.searchsorted(token_starts, flatten_bytes(chunks)[1])
        return to_binary_array(
            self._token_at[token_starts].astype(TOKEN_ID_DTYPE), chunk_offsets
        )

    def _encode_halves(self, starts: np.ndarray, ends: np.ndarray) -> None:
        is_leaf = ends - starts <= self._leaf_bytes
        self._merge(starts[is_leaf], ends[is_leaf])
        starts, ends = starts[~is_leaf], ends[~is_leaf]
        if len(starts):
            midpoints = (starts + ends) // 2
            self._encode_halves(
                np.concatenate([starts, midpoints]), np.concatenate([midpoints, ends])
            )
            self._join(starts, midpoints, ends)

    def _join(
        self, starts: np.ndarray, midpoints: np.ndarray, ends: np.ndarray
    ) -> None:
        low = self._start_at[midpoints - 1]
        high = self._end_at(midpoints)
        step = 1
        while len(low):
            first = self._token_at[low]
            last = self._token_at[high - 1]
            self._merge(low, high)
            grow_left = (low > starts) & (self._token_at[low] != first)
            grow_right = (high < ends) & (self._token_at[high - 1] != last)
            low = np.where(
                grow_left, self._start_at[np.maximum(low - step, starts)], low
            )
            high = np.where(
                grow_right, self._end_at(np.minimum(high + step, ends) - 1), high
            )
            active = grow_left | grow_right
            starts = starts[active]
            ends = ends[active]
            low = low[active]
            high = high[active]
            step *= 4

    def _end_at(self, positions: np.ndarray) -> np.ndarray:
        return self._start_at[positions] + self._token_bytes[self._token_at[positions]]

    def _place(self, ids: np.ndarray, starts: np.ndarray) -> None:
        lengths = self._token_bytes[ids]
        positions = concat_ranges(starts, lengths)
        self._token_at[positions], self._start_at[positions] = np.repeat(
            ids, lengths
        ), np.repeat(starts, lengths)

    def _merge(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Re-encode windows from their bytes, applying each window's lowest-ranked merge on every iteration."""
        is_long = ends - starts > _ARRAY_WINDOW_BYTES
        for start, end in zip(starts[is_long], ends[is_long], strict=True):
            self._merge_by_heap(start, end)
        sizes = (ends - starts)[~is_long]
        positions = concat_ranges(starts[~is_long], sizes)
        ids = self._byte_ids[self._data[positions]]
        while len(sizes):
            offsets = lengths_to_offsets(sizes)
            merged = self._merged[self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))]
            merged[offsets[1:] - 1] = _NO_MERGE
            best = (
                np.minimum.reduceat(merged << 32 | np.arange(len(ids)), offsets[:-1])
                & 0xFFFFFFFF
            )
            has_merge = merged[best] != _NO_MERGE
            active = np.repeat(has_merge, sizes)
            self._place(ids[~active], positions[~active])
            best = best[has_merge]
            ids[best], active[best + 1] = merged[best], False
            ids = ids[active]
            positions = positions[active]
            sizes = sizes[has_merge] - 1

    def _merge_by_heap(self, start: int, end: int) -> None:
        ids = [*self._byte_ids[self._data[start:end]].tolist(), -1]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int]] = []

        def get_merge_rank(pos: int) -> int | None:
            return (
                self._merge_of.get(ids[pos] << 32 | ids[next_pos[pos]])
                if ids[pos] >= 0
                else None
            )

        def push_candidates(*positions: int) -> None:
            for pos in positions:
                if (rank := get_merge_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))

        push_candidates(*range(len(ids)))
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_merge_rank(pos) == rank:
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos], next_pos[pos] = rank, -1, next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                push_candidates(prev_pos[pos], pos)
        merged = np.array(ids)
        self._place(merged[merged >= 0], start + np.flatnonzero(merged >= 0))
