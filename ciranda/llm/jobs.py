"""Jobs that run the operators with production settings on a directory of ``documents``, ``labels`` and ``embeddings``.

Each job returns one row per input row. Large values are returned as digests, which makes runs easy to compare.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    unhex,
)

from ciranda.llm.bpe import decode_documents, encode_documents, load_ranks
from ciranda.llm.corpus import (
    in_fold,
    read_table,
    text_or_empty,
    vocabulary_path,
    word_count,
)
from ciranda.llm.embedding_dedup import find_embedding_groups
from ciranda.llm.language import identify_languages, train_language_model
from ciranda.llm.mixing import Curriculum, plan_mix, cyclic_ramp_schedule
from ciranda.llm.quality import QualityModel, quality_score, train_quality_model
from ciranda.llm.sharding import build_star_edges, shard_documents
from ciranda.llm.simhash import find_near_duplicate_groups
from ciranda.llm.suffix_dedup import bytes_outside_spans, with_repeated_spans
from ciranda.llm.token_shards import read_token_shards, write_token_shards
from ciranda.sources.workspace import materialize, new_scratch_path

SHARD_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
MIN_QUALITY = 0.7
SHARDS = 24
# Each stored document has an 8-byte id in addition to its text.
RECORD_OVERHEAD_BYTES = 8
# (fold, number of folds) held out from training each model, so that its accuracy can be measured.
LANGUAGE_HOLDOUT = (0, 5)
QUALITY_HOLDOUT = (2, 4)


def compressed_token_shards(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    vocabularies: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token shards, then read back each document's offset, length and checksum."""
    path = output or new_scratch_path(spark)
    docs = read_table(spark, source, "documents")
    write_token_shards(
        docs, path, vocabulary_path(SHARD_TOKENIZER, vocabularies), END_OF_DOCUMENT
    )
    return read_token_shards(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the lowest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_labels(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language and language spans, using a model trained without the holdout fold."""
    docs = read_table(spark, source, "documents").withColumn(
        "held_out", in_fold(*LANGUAGE_HOLDOUT)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    labelled = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return labelled.select("doc_id", "held_out", "lang_pred", "score", "lang_spans")


def corpus_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model without the holdout fold, using documents labelled ``quality = 1`` as positives."""
    return train_quality_model(
        docs.filter(~in_fold(*QUALITY_HOLDOUT)), labels.filter("quality = 1")
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's quality score and whether it meets the ``MIN_QUALITY`` threshold."""
    docs = read_table(spark, source, "documents")
    score = quality_score(
        corpus_quality_model(docs, read_table(spark, source, "labels"))
    )
    scored = docs.select(
        "doc_id", in_fold(*QUALITY_HOLDOUT).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def bpe_round_trip(
    spark: SparkSession, source: str, vocabularies: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""
    ranks = load_ranks(vocabulary_path(MULTILINGUAL_RANKS, vocabularies))
    encoded = encode_documents(read_table(spark, source, "documents"), ranks).select(
        "doc_id", "token_ids"
    )
    return decode_documents(encoded, ranks).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def curriculum_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, ordered by first training position."""
    sizes = materialize(
        read_table(spark, source, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    return plan_mix(sizes, Curriculum(cyclic_ramp_schedule()), col("size")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "positions",
    )


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating duplicates where they fit."""
    doc_metadata = read_table(spark, source, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        unhex(sha2(text_or_empty(), 256)).alias("digest"),
    )
    docs = materialize(doc_metadata)
    sharded = shard_documents(
        docs.drop("digest"), build_star_edges(docs, col("digest")), SHARDS, col("size")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def embedding_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's near-duplicate count and group, marking the lowest id in each group as ``kept``."""
    groups = find_embedding_groups(read_table(spark, source, "embeddings"))
    return groups.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept", "recall"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return how much of each document is duplicated in the corpus, and a digest of the remaining text."""
    return with_repeated_spans(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        expr(
            "aggregate(repeated_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2(bytes_outside_spans(col("text"), col("repeated_spans")), 256).alias(
            "kept_sha256"
        ),
    )
