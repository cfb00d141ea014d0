"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cache

import tiktoken
import xxhash

from ciranda.llm.bpe import load_ranks
from ciranda.llm.corpus import vocabulary_path

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_simhash(text: str | None, shingle_size: int = 3) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Return the lowest node index in each node's connected component."""
    component_ids = [-1] * num_nodes
    for root in range(num_nodes):
        stack = [root] if component_ids[root] < 0 else []
        while stack:
            node = stack.pop()
            component_ids[node] = root
            neighbours = [
                other
                for other in range(num_nodes)
                if component_ids[other] < 0 and has_edge(node, other)
            ]
            for other in neighbours:
                component_ids[other] = root
            stack += neighbours
    return component_ids


def repeated_spans(
    texts: Sequence[str | None], min_length: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    ngram_counts = Counter(
        data[i : i + min_length]
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    result = []
    for data in encoded:
        repeat_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if ngram_counts[data[i : i + min_length]] > 1:
                repeat_mask[i : i + min_length] = b"\1" * min_length
        result.append([match.span() for match in re.finditer(b"\1+", repeat_mask)])
    return result


def get_segments_outside_spans(
    text: str | None, spans: Sequence[tuple[int, int]]
) -> list[bytes]:
    bounds = [0, *(bound for span in spans for bound in span), None]
    return [
        (text or "").encode()[start:end]
        for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    ]


@cache
def multilingual_ranks() -> dict[bytes, int]:
    return load_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def make_bpe_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def pack_token_ids(ids: Sequence[int]) -> bytes:
    return b"".join(token_id.to_bytes(4, "little") for token_id in ids)
