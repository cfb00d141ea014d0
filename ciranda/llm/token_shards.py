"""Store a tokenized corpus in Re-Pair-compressed shards that support full scans and random access.

Shards are stored as Parquet, one row per shard. ``part`` is the ID of the partition that wrote the shard,
``part_start`` is its token offset within that partition, and ``doc_ids`` and ``doc_lengths`` list its documents. Each
``Grammar`` field follows as a binary column: a one-byte width header, then little-endian unsigned integers of that
width.
"""

import os
from collections.abc import Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, spark_partition_id
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ciranda.llm.arrays import to_binary_array, split_by_size, lengths_to_offsets
from ciranda.llm.chunks import TOKEN_ID_DTYPE, ChunkCache
from ciranda.llm.corpus import text_or_empty
from ciranda.llm.grammar import Grammar, compress

SHARD_TOKENS = 1 << 18
# Larger partitions improve the hit rate of each task's word cache.
DOCUMENTS_PER_PART = 20_000
# Readers keep every partition's start offset in memory, so cap the count and let partitions grow instead.
MAX_PARTS = 50_000

_ENCODE_BYTES = 4 << 20
_SCHEMA = (
    "part int, part_start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    + ", ".join(f"`{field}` binary" for field in Grammar._fields)
)


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: Path,
    eos_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the tokens to the new directory ``path`` in ``doc_id`` order.

    Documents are range-partitioned by ID, and each task encodes and compresses its own range. A shard holds about
    ``shard_tokens`` tokens, but documents are never split, so a very long text produces a larger shard. A null text
    is treated as empty and yields only ``eos_id``. Special-token strings are encoded as ordinary text. Null document
    IDs sort first; rows with duplicate IDs are all written, ordered by text. Other columns are ignored, and empty
    input produces no shards.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens_written = None, 0
        for batch in batches:
            encoder = encoder or _TextEncoder(tokenizer_json)
            for start, end in split_by_size(
                pc.binary_length(batch["text"]).to_numpy(), _ENCODE_BYTES
            ):
                ids, offsets = encoder.encode(batch["text"][start:end])
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                for low, high in split_by_size(np.diff(offsets), shard_tokens):
                    yield _build_shard_record(
                        batch[start + low : start + high],
                        ids,
                        offsets[low : high + 1],
                        tokens_written,
                    )
                tokens_written += len(ids)

    texts_df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    num_partitions = max(
        texts_df.count() // DOCUMENTS_PER_PART,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_df = texts_df.repartitionByRange(
        min(num_partitions, MAX_PARTS), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    sorted_df.withColumn("part", spark_partition_id()).mapInArrow(
        build_shards, _SCHEMA
    ).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and packed ``token_ids``."""

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            offsets = lengths_to_offsets(shard["doc_lengths"])
            columns = {
                "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                "start": shard["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": to_binary_array(
                    _deserialize_grammar(shard).decode().astype(TOKEN_ID_DTYPE), offsets
                ),
            }
            yield pa.record_batch(columns)

    return _read_shards_with_offsets(spark, path).mapInArrow(
        decode_documents, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read corpus tokens in ``[start, stop)``, returning ``start`` and packed ``token_ids`` per overlapping shard."""

    def decode_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            slice_start = max(start, shard["start"])
            ids = _deserialize_grammar(shard).decode(
                slice_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch(
                {
                    "start": [slice_start],
                    "token_ids": [ids.astype(TOKEN_ID_DTYPE).tobytes()],
                }
            )

    overlapping_df = _read_shards_with_offsets(spark, path).filter(
        f"greatest(start, {start}) < least(start + n_tokens, {stop})"
    )
    return overlapping_df.mapInArrow(decode_slices, "start long, token_ids binary")


class _TextEncoder:
    """Wraps any ``tokenizers`` tokenizer. Plain byte-level tokenizers use a cache to encode each distinct word once."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        splits_at_words = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        self._cache = ChunkCache() if splits_at_words else None
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(i) or "")
                for i in range(tokenizer.get_vocab_size())
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._cache is None:
            return self._call(texts.to_pylist(), is_pretokenized=False)
        return self._cache.encode(texts, self._encode_chunks)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Encode chunks in batches to reduce overhead, then recover the chunk boundaries from their byte lengths."""
        words = chunks.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        ids, _ = self._call(
            [words[i : i + 128] for i in range(0, len(words), 128)],
            is_pretokenized=True,
        )
        chunk_offsets = lengths_to_offsets(pc.binary_length(chunks).to_numpy())
        return to_binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), chunk_offsets),
        )

    def _call(
        self, inputs: list, is_pretokenized: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encode([sequence], is_pretokenized, add_special_tokens=False)[0].ids
            for sequence in inputs
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), TOKEN_ID_DTYPE
        ), lengths_to_offsets([len(ids) for ids in id_lists])


def _build_shard_record(
    docs: pa.RecordBatch, ids: np.ndarray, offsets: np.ndarray, tokens_written: int
) -> pa.RecordBatch:
    header = {
        "part": docs["part"][:1],
        "part_start": [tokens_written + offsets[0]],
        "n_tokens": [offsets[-1] - offsets[0]],
        "doc_ids": pa.array([docs["doc_id"].to_pylist()], pa.list_(pa.int64())),
        "doc_lengths": [np.diff(offsets)],
    }
    grammar = compress(ids[offsets[0] : offsets[-1]])
    return pa.record_batch(
        header
        | {field: [_packed(values)] for field, values in grammar._asdict().items()}
    )


def _packed(values: np.ndarray) -> bytes:
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    return (
        bytes([width])
        + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
    )


def _unpack_integers(data: bytes) -> np.ndarray:
    byte_matrix = np.frombuffer(data, np.uint8)[1:].reshape(-1, data[0])
    return sum(
        byte_matrix[:, byte_idx].astype(np.int64) << 8 * byte_idx
        for byte_idx in range(data[0])
    )


def _deserialize_grammar(shard: dict) -> Grammar:
    return Grammar(*(_unpack_integers(shard[field]) for field in Grammar._fields))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read shards and add their global token offset, ``start``. Collects one count per partition to the driver."""
    shards_df = spark.read.schema(_SCHEMA).parquet(path)
    token_counts = dict(shards_df.groupBy("part").sum("n_tokens").collect())
    starts = accumulate(
        (token_counts.get(part, 0) for part in range(max(token_counts, default=0))),
        initial=0,
    )
    return shards_df.withColumn(
        "start",
        expr(f"array({', '.join(f'{start}L' for start in starts)})[part] + part_start"),
    )
