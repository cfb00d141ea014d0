"""Document fingerprinting with closed syncmers, using column expressions that need no Python UDFs or shuffles.

A k-mer (``k`` consecutive bytes) is a closed syncmer if its first or last ``s``-byte substring (s-mer) has the
minimum hash (Edgar, "Syncmers are more sensitive than minimizers"). Selection depends only on the k-mer, so a
passage has the same anchors in every text that contains it. About 2 in ``k - s + 1`` k-mers are selected, including
at least one of any ``k - s`` consecutive k-mers, so texts sharing a substring of ``2k - s - 1`` bytes share an anchor.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    coalesce,
    concat,
    flatten,
    get,
    least,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ciranda.llm.corpus import let

KMER_BYTES = 20
SMER_BYTES = 8

# Texts are scanned in overlapping blocks of this many k-mers to limit the number of hashes in memory.
_BLOCK_KMERS = 4096


def syncmer_anchors(text: Column, k: int = KMER_BYTES, s: int = SMER_BYTES) -> Column:
    """Return a text's anchors in order, with each syncmer's ``position`` (zero-based UTF-8 byte offset) and ``hash``.

    A k-mer also qualifies if its first or last s-mer ties for the minimum. A text too short to contain a syncmer
    gets a single anchor covering all its bytes, and null is treated as empty, so every text has at least one anchor
    and identical texts have identical anchors.
    """
    if not 0 < s < k:
        raise ValueError("s must be positive and smaller than k")

    def build_anchor(position: Column, kmer: Column) -> Column:
        return struct(position.alias("position"), xxhash64(kmer).alias("hash"))

    def find_block_anchors(block: Column, start: Column) -> Column:
        positions = sequence(lit(1), length(block) - s + 1)
        smer_hashes = transform(
            positions, lambda pos: xxhash64(block.substr(pos, lit(s)))
        )
        indices = let(
            smer_hashes, lambda hashes: _closed_syncmer_indices(hashes, k - s)
        )
        return transform(
            indices, lambda i: build_anchor(start + i, block.substr(i + 1, lit(k)))
        )

    def extract_anchors(data: Column) -> Column:
        def scan_block(start: Column) -> Column:
            return let(
                data.substr(start + 1, lit(_BLOCK_KMERS + k - 1)),
                lambda block: find_block_anchors(block, start),
            )

        starts = when(
            length(data) >= k, sequence(lit(0), length(data) - k, lit(_BLOCK_KMERS))
        )
        syncmers = flatten(transform(starts, scan_block))
        fallback = array(build_anchor(lit(0), data))
        return let(
            syncmers,
            lambda anchors: when(size(anchors) > 0, anchors).otherwise(fallback),
        )

    return let(coalesce(text, lit("")).cast("binary"), extract_anchors)


def fingerprint(anchors: Column) -> Column:
    """Return the SHA-256 hex digest of the ordered anchor hashes, as a compact key for grouping and storage."""
    return sha2(array_join(anchors["hash"].cast("array<string>"), ","), 256)


def likeness(anchors: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchor hashes, from 0 to 1."""
    hashes = anchors["hash"], other["hash"]
    return size(array_intersect(*hashes)) / size(array_union(*hashes))


def matching_positions(anchors: Column, other: Column) -> Column:
    """Return a (``position``, ``other_position``) pair for each anchor hash shared by two texts.

    Matches within a copied passage have a constant offset. A recurring hash is matched once, pairing its last
    position in the first text with its first position in the other, so the result is never longer than its inputs.
    """

    def tag_anchors(side_anchors: Column, side_id: int) -> Column:
        tag = lit(side_id).alias("tag")
        return transform(
            side_anchors,
            lambda x: struct(x["hash"].alias("hash"), tag, x["position"].alias("at")),
        )

    def match_adjacent(row: Column, next_row: Column) -> Column:
        is_match = (row["hash"] == next_row["hash"]) & (row["tag"] < next_row["tag"])
        return when(
            is_match,
            struct(row["at"].alias("position"), next_row["at"].alias("other_position")),
        )

    merged = sort_array(concat(tag_anchors(anchors, 0), tag_anchors(other, 1)))
    pairs = let(
        merged,
        lambda rows: transform(
            rows, lambda row, i: match_adjacent(row, get(rows, i + 1))
        ),
    )
    return sort_array(array_compact(pairs))


def _closed_syncmer_indices(hashes: Column, last_offset: int) -> Column:
    """Return each index ``i`` where the hashes from ``i`` through ``i + last_offset`` have a minimum at either end."""
    num_kmers = size(hashes) - last_offset
    boundary_mins = zip_with(
        F.slice(hashes, 1, num_kmers),
        F.slice(hashes, last_offset + 1, num_kmers),
        lambda a, b: least(a, b),
    )

    def get_index_if_min(boundary_min: Column, i: Column) -> Column:
        # Nest the comparisons to the right so they short-circuit on the first failure.
        is_min = reduce(
            lambda acc, step: (boundary_min <= get(hashes, i + step)) & acc,
            range(1, last_offset),
            lit(True),
        )
        return when(is_min, i).otherwise(-1)

    return array_remove(transform(boundary_mins, get_index_if_min), -1)
