"""Exact substring deduplication using a sparse, range-partitioned suffix array.

Shuffling every suffix would move hundreds of times the corpus size. Identical windows have the same anchor (see
``suffix_buckets``), so the suffixes at anchors, about one position in fifty, are enough to find all duplicates:

1. Each task deduplicates anchors within a batch, which eliminates periodic runs and most copies of a very common
   passage. Suffixes with a globally unique prefix hash cannot be part of a repeat and are not shuffled either.
2. The remaining suffixes are range-partitioned by their leading bytes, using sampled boundaries. Ties are broken by
   document to avoid skew, so a passage found in a third of all documents spreads over as many buckets as needed.
3. Each bucket is sorted with multikey quicksort, and repeats are detected from common prefixes.
4. The windows at both boundaries of each bucket are compared byte for byte with those of the other buckets.

Hashes are only used to prune candidates; every repeat is verified against the actual bytes.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from ciranda.llm.arrays import (
    BATCH_BYTES,
    to_binary_array,
    split_by_size,
    flatten_bytes,
    find_run_starts,
)
from ciranda.llm.corpus import document_key, let, text_or_empty, unpack_row, pack_row
from ciranda.llm.suffix_buckets import Anchors, SuffixBucket, find_anchors
from ciranda.sources.workspace import materialize

MIN_REPEAT_BYTES = 200
BUCKET_ROWS = 60_000
# Above this many buckets, each task processes several consecutive buckets.
MAX_TASKS = 50_000

# A task resets its tracked prefix hashes at this limit, which corresponds to about 200 MB of text.
_MAX_TRACKED_PREFIXES = 4_000_000

_KEY_FIELD = "key struct<id: long, check: int>"
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def with_repeated_spans(
    docs: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    bucket_rows: int = BUCKET_ROWS,
    max_tasks: int = MAX_TASKS,
) -> DataFrame:
    """Add or replace ``repeated_spans``, the maximal byte ranges covered by repeated substrings of ``length`` bytes.

    Spans are sorted, with ``start`` and exclusive ``end`` given as zero-based UTF-8 byte offsets. A substring is
    repeated if it also starts at any other position, including in the same text. All occurrences are marked, and
    none crosses a document boundary. Duplicate rows are therefore marked in full, while null or empty texts and
    texts shorter than ``length`` have no spans. IDs may be null or non-unique. All input rows and their other
    columns are preserved. Each task needs about 1.5 kB of memory per row of ``bucket_rows``.
    """
    return unpack_row(
        _find_repeated_spans(docs, length, bucket_rows, max_tasks),
        repeated_spans=col("spans"),
    )


def remove_repeats(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove repeated spans from ``text``, preserving all rows and columns.

    Characters partially covered by a span are removed entirely, so the output is valid UTF-8. Null texts stay null,
    and fully repeated texts become empty.
    """
    deduplicated_text = bytes_outside_spans(
        col("row.text"), col("spans"), whole_characters=True
    ).cast("string")
    marked_df = _find_repeated_spans(docs, length, bucket_rows, MAX_TASKS)
    return unpack_row(marked_df, text=when(isnotnull("row.text"), deduplicated_text))


def bytes_outside_spans(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Concatenate the bytes of ``text`` outside ``spans``, optionally dropping partially covered characters."""

    def concat_gaps(data: Column) -> Column:
        def align_to_char(offset: Column, step: int) -> Column:
            for _ in range(3 * whole_characters):
                offset = let(
                    offset,
                    lambda pos: when(
                        _is_utf8_continuation(data, pos), pos + step
                    ).otherwise(pos),
                )
            return offset

        def extract_gap(start: Column, end: Column) -> Column:
            segment = let(
                align_to_char(start, 1),
                lambda pos: data.substr(pos + 1, align_to_char(end, -1) - pos),
            )
            return segment.cast("string")

        starts = array_prepend(spans["end"].cast("array<int>"), 0)
        ends = array_append(spans["start"].cast("array<int>"), F.length(data))
        return array_join(zip_with(starts, ends, extract_gap), "").cast("binary")

    return let(coalesce(text, lit("")).cast("binary"), concat_gaps)


def _is_utf8_continuation(data: Column, offset: Column) -> Column:
    return data.substr(offset + 1, lit(1)).between(lit(b"\x80"), lit(b"\xbf"))


def _find_repeated_spans(
    docs: DataFrame, length: int, bucket_rows: int, max_tasks: int
) -> DataFrame:
    keyed_df = docs.select(document_key().alias("key"), pack_row(docs))
    text = text_or_empty("row.text").cast("binary")
    anchors_df = materialize(
        _find_candidate_anchors(keyed_df.select("key", text.alias("text")), length)
    )
    local_repeats_df = anchors_df.filter("place IS NULL").selectExpr(
        "key", "first AS start", f"last + {length} AS end"
    )
    suffixes_df = anchors_df.filter("place IS NOT NULL")

    doc_anchors_df = suffixes_df.groupBy("key").agg(
        collect_set(struct("place", "first", "last")).alias("anchors")
    )
    # Read the text through the full row struct to prevent column pruning, so both joins reuse one document shuffle.
    unpruned_text = let(col("row"), lambda row: row["text"]).cast("binary")
    contexts_df = keyed_df.join(doc_anchors_df, "key").select(
        "key", inline(_extract_anchor_contexts(unpruned_text, length))
    )
    sort_keys = expr("substring(context, back + 1)"), "key", "place"
    num_buckets = suffixes_df.count() // bucket_rows + 1
    partitioned_df = contexts_df.repartitionByRange(
        min(num_buckets, max_tasks), *sort_keys
    )
    if num_buckets > max_tasks:
        repeats_df = _find_spans_in_buckets(
            partitioned_df.sortWithinPartitions(*sort_keys),
            length,
            cut_after=bucket_rows,
        )
    else:
        repeats_df = _find_spans_in_buckets(
            partitioned_df, length, cut_after=sys.maxsize
        )

    repeats_df = repeats_df.unionByName(local_repeats_df)
    spans_df = repeats_df.groupBy("key").agg(
        _merged(collect_set(struct("start", "end"))).alias("spans")
    )
    return keyed_df.join(spans_df, "key", "left").select(
        "row", coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans")
    )


def _find_candidate_anchors(texts_df: DataFrame, length: int) -> DataFrame:
    """Return anchors whose prefix may be duplicated, plus windows already known to repeat (with a null ``place``)."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tracker = _PrefixHashTracker()
        for batch in batches:
            for start, end in split_by_size(
                pc.binary_length(batch["text"]).to_numpy(), BATCH_BYTES
            ):
                anchors = find_anchors(*flatten_bytes(batch["text"][start:end]), length)
                yield from _build_anchor_batches(
                    batch["key"][start:end], anchors, tracker
                )

    schema = (
        f"{_KEY_FIELD}, place int, first int, last int, witness long, repeated boolean"
    )
    return _filter_global_repeats(texts_df.mapInArrow(extract_anchors, schema))


class _PrefixHashTracker:
    """Tracks the prefix hashes a task has emitted. Two copies are enough to flag a duplicate, so a third is skipped."""

    def __init__(self):
        self._sent = np.empty(0, np.int64)

    def send(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the hashes still to emit and record them as sent. Input must be sorted and distinct."""
        sent = self._sent if len(self._sent) < _MAX_TRACKED_PREFIXES else self._sent[:0]
        positions = np.searchsorted(sent, hashes)
        should_emit = np.searchsorted(sent, hashes, side="right") - positions < 2
        self._sent = np.insert(sent, positions[should_emit], hashes[should_emit])
        return should_emit


def _build_anchor_batches(
    keys: pa.Array, anchors: Anchors, tracker: _PrefixHashTracker
) -> Iterator[pa.RecordBatch]:
    """Yield a batch with the first occurrence of each anchor, then a batch with a row per run of duplicated anchors."""

    def build_batch(
        first_idx: np.ndarray,
        last_idx: np.ndarray,
        positions: pa.Array,
        match_keys: pa.Array,
        repeated: np.ndarray,
    ):
        first = anchors.first[first_idx].astype(np.int32)
        last = anchors.last[last_idx].astype(np.int32)
        columns = {
            "key": keys.take(anchors.text[first_idx]),
            "place": positions,
            "first": first,
            "last": last,
        }
        return pa.record_batch(columns | {"witness": match_keys, "repeated": repeated})

    unique_idx = np.flatnonzero(anchors.original == np.arange(len(anchors.text)))
    hashes = anchors.lead_hash[unique_idx]
    distinct, first_seen, inverse, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    known_repeat = ~tracker.send(distinct)[inverse]
    match_keys = pa.array(
        hashes, mask=known_repeat | (first_seen[inverse] != np.arange(len(unique_idx)))
    )
    yield build_batch(
        unique_idx,
        unique_idx,
        pa.array(anchors.place[unique_idx], pa.int32()),
        match_keys,
        known_repeat | (counts[inverse] > 1),
    )

    is_duplicate = np.bincount(anchors.original)[anchors.original] > 1
    first_idx = find_run_starts(np.where(is_duplicate, anchors.text, -1))
    last_idx = first_idx + np.diff(first_idx, append=len(is_duplicate)) - 1
    first_idx, last_idx = (
        first_idx[is_duplicate[first_idx]],
        last_idx[is_duplicate[first_idx]],
    )
    yield build_batch(
        first_idx,
        last_idx,
        pa.nulls(len(first_idx), pa.int32()),
        pa.nulls(len(first_idx), pa.int64()),
        is_duplicate[first_idx],
    )


def _extract_anchor_contexts(text: Column, length: int) -> Column:
    """For each entry in ``anchors``, return its position, its offset within its windows, and the windows' bytes."""

    def extract_context(data: Column, anchor: Column) -> Column:
        position = anchor["place"]
        first = anchor["first"]
        last = anchor["last"]
        context = data.substr(first + 1, last - first + length)
        return struct(
            position.alias("place"),
            (position - first).alias("back"),
            context.alias("context"),
        )

    return let(
        text,
        lambda data: transform("anchors", lambda anchor: extract_context(data, anchor)),
    )


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of ``batch_size`` rows. The last batch may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= batch_size:
            combined = pa.concat_batches(buffer)
            buffer = [combined[batch_size:]]
            yield combined[:batch_size]
    if any(map(len, buffer)):
        buffer = [pa.concat_batches(buffer)]
        yield buffer[0]


def _find_spans_in_buckets(
    partitioned_df: DataFrame, length: int, cut_after: int
) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) of repeated windows. Sorted partitions may be split into buckets."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches, cut_after):
            yield from process_bucket(batch)

    def process_bucket(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        positions = batch["place"].to_numpy().astype(np.int64)
        bucket = SuffixBucket(
            *flatten_bytes(batch["context"]), batch["back"].to_numpy(), length
        )

        def build_spans(
            indices: np.ndarray,
            first: np.ndarray,
            last: np.ndarray,
            match_keys: pa.Array,
        ) -> pa.RecordBatch:
            columns = {
                "key": batch["key"].take(indices),
                "start": first,
                "end": last + length,
            }
            return pa.record_batch(
                columns | {"witness": match_keys, "repeated": match_keys.is_null()}
            )

        for indices, lookback, windows in bucket.compare():
            starts = positions[indices] - lookback
            yield build_spans(
                indices,
                starts,
                starts,
                to_binary_array(windows.ravel(), np.arange(len(indices) + 1) * length),
            )
        # All windows of an anchor overlap, so its repeated windows form a single span.
        indices = np.flatnonzero(bucket.most >= 0)
        first = (positions - bucket.most)[indices]
        last = (positions - bucket.least)[indices]
        yield build_spans(indices, first, last, pa.nulls(len(indices), pa.binary()))

    schema = f"{_KEY_FIELD}, start long, end long, witness binary, repeated boolean"
    return _filter_global_repeats(partitioned_df.mapInArrow(process_partition, schema))


def _filter_global_repeats(df: DataFrame) -> DataFrame:
    """Keep rows that were flagged ``repeated`` locally or share their match key (``witness``) with another row.

    Within a task, only one or two rows per value have ``witness`` set. The rest are partitioned by document, so a
    value shared by most documents does not cause skew.
    """
    match_window = Window.partitionBy("witness", when(isnull("witness"), col("key.id")))
    counted_df = df.withColumn("witnesses", count("witness").over(match_window))
    return counted_df.filter("repeated OR witnesses > 1").drop(
        "witness", "witnesses", "repeated"
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. With starts and ends each sorted, a gap is an end before the next start."""

    def merge_intervals(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        array(sort_array(spans["start"]), sort_array(spans["end"])),
        lambda bounds: merge_intervals(bounds[0], bounds[1]),
    )
