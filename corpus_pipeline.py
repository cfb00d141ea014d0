"""Filter, deduplicate, mix and encode raw documents into token ids in training order.

Each stage takes the Spark session, the previous stage's output and the directory of the corpus tables.
Every stage preserves extra columns and returns no rows for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, expr

from ciranda.llm.bpe import encode_documents, load_ranks
from ciranda.llm.corpus import read_table, vocabulary_path
from ciranda.llm.jobs import MIN_QUALITY, MULTILINGUAL_RANKS, corpus_quality_model
from ciranda.llm.mixing import (
    Curriculum,
    mix_sources,
    cyclic_ramp_schedule,
    with_training_position,
)
from ciranda.llm.quality import quality_score
from ciranda.llm.simhash import drop_near_duplicates
from ciranda.llm.suffix_dedup import remove_repeats
from ciranda.session import build_session
from ciranda.sources.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents and trusted labels, then drop low-quality, null and blank texts."""
    model = corpus_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(model) >= MIN_QUALITY)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group. Texts without words form a single group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once and recompute ``n_chars``, preserving all rows and null texts."""
    return remove_repeats(docs).withColumn("n_chars", char_length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents to match the target source weights, and sort them in training order.

    A null source is treated as a separate source, and texts without words are dropped.
    """
    return mix_sources(docs, Curriculum(cyclic_ramp_schedule()))


def encode_as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids (little-endian uint32) and token count. Null text yields no tokens.

    Also adds ``training_position``, so the training order can be restored after a later read or shuffle.
    """
    encoded_df = encode_documents(
        with_training_position(docs), load_ranks(vocabulary_path(MULTILINGUAL_RANKS))
    )
    return encoded_df.withColumn("n_tokens", expr("length(token_ids) DIV 4")).drop(
        "text"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.source).orderBy("training_position").write.parquet(
        options.output
    )
