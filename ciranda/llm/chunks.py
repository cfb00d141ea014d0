"""Per-task cache that avoids re-encoding repeated words, for byte-level BPE with the standard split pattern.

No match of that pattern crosses from a visible character to whitespace, or from a letter to a non-letter. The last
whitespace character before a visible character starts a match, and unless it is a space it is the whole match. Text
split at these boundaries therefore encodes to the concatenation of its chunks' encodings.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from ciranda.llm.arrays import to_binary_array, flatten_bytes

# The GPT-2 pre-tokenizer pattern, used by the public byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are packed as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


class ChunkCache:
    """Cache of token ids by chunk.

    When it exceeds ``capacity``, only the oldest ``capacity // 2`` entries are kept, since common words appear early.
    """

    def __init__(self, capacity: int = 500_000):
        self._capacity = capacity
        self._known = self._ids = pa.array([], pa.binary())

    def encode(
        self, texts: pa.Array, encode_chunks: Callable[[pa.Array], pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that separate the texts.

        ``encode_chunks`` maps a binary array of uncached chunks to their packed token ids.
        """
        data, text_offsets = flatten_bytes(texts)
        split_points = _find_split_points(data, text_offsets)
        num_cached = len(self._known)
        dict_array = pa.concat_arrays(
            [self._known, to_binary_array(data, split_points)]
        ).dictionary_encode()
        self._known = dict_array.dictionary
        if len(self._known) > num_cached:
            self._ids = pa.concat_arrays(
                [self._ids, encode_chunks(self._known[num_cached:])]
            )
        packed, chunk_offsets = flatten_bytes(
            self._ids.take(dict_array.indices[num_cached:])
        )
        if len(self._known) > self._capacity:
            self._known, self._ids = (
                self._known[: self._capacity // 2],
                self._ids[: self._capacity // 2],
            )
        return (
            packed.view(TOKEN_ID_DTYPE),
            chunk_offsets[np.searchsorted(split_points, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find the most common safe split points. Uses only ASCII bytes, as others may be part of multi-byte whitespace."""
    is_visible = (data > 0x20) & (data < 0x7F)
    is_letter = (data | 0x20) - ord("a") < 26
    is_newline = data == ord("\n")
    is_whitespace = is_newline | (data == ord(" "))
    next_is_visible = np.append(is_visible[1:], False)
    next_is_visible[text_offsets[1:] - 1] = False

    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        is_visible[:-1] & is_whitespace[1:]
        | is_letter[:-1] & (is_visible & ~is_letter)[1:]
    )
    is_split[:-1] |= is_whitespace & next_is_visible
    is_split[1:] |= is_newline & next_is_visible
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
