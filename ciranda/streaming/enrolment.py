"""Streaming job for enrolment requests and closures."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ciranda.enrolment.allocation import CLOSURE_COLUMNS, REQUEST_COLUMNS
from ciranda.enrolment.effects import (
    CLOSURE_JOURNAL,
    REQUEST_JOURNAL,
    apply_writes,
    highest_enrolment_key,
)
from ciranda.operators.relational import union_all
from ciranda.settings import CENTRE_LIMIT, RUN_DATE
from ciranda.sources.catalog import CHANGE_FEED
from ciranda.sources.extracts import make_schema_validator, stream_extract
from ciranda.sources.revision import Revision
from ciranda.sources.workspace import new_output_folder
from ciranda.streaming.runner import run_stream_to_store


def enrolment_feed_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
    centre_limit: int = CENTRE_LIMIT,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply incoming enrolment requests and closures in order, promoting from the waitlist as seats free up.

    Files must arrive as consecutive ranges of ``seq``; batch boundaries do not affect the result.
    Returns the outcome of every request and closure.
    """
    output_path = output or new_output_folder(spark)
    changes_df = stream_extract(spark, source, CHANGE_FEED, files_per_batch).filter(
        "operacao IN ('matricular', 'encerrar')"
    )
    store = run_stream_to_store(
        changes_df.select(
            "seq", "operacao", *dict.fromkeys(REQUEST_COLUMNS + CLOSURE_COLUMNS)
        ),
        make_schema_validator(spark, source, CHANGE_FEED),
        output_path,
        CLOSURE_JOURNAL,
        lambda batch_df: apply_feed_batch(
            Revision(spark, source, output_path), batch_df, run_date, centre_limit
        ),
        interval,
    )
    return union_all(
        store[name].select("seq", "operacao", "resultado")
        for name in (REQUEST_JOURNAL, CLOSURE_JOURNAL)
    )


def apply_feed_batch(
    revision: Revision, batch_df: DataFrame, run_date: date, centre_limit: int
) -> None:
    """Process one change feed batch and publish enrolments, waitlist, students and journals together.

    Keys generated by the stream are unknown to the feed, so a closure can only reference an enrolment
    that existed when the stream started. The first batch processes the backlog. Later batches count
    and sort only the affected centres and rewrite only the files that contain changed rows.
    """
    apply_writes(
        revision,
        run_date,
        centre_limit,
        requests=revision.pending(
            REQUEST_JOURNAL, "matricular", columns=REQUEST_COLUMNS, feed=batch_df
        ),
        closures=revision.pending(
            CLOSURE_JOURNAL, "encerrar", columns=CLOSURE_COLUMNS, feed=batch_df
        ),
        highest_closable=highest_enrolment_key(revision, "inicio_fluxo_matriculas"),
        few=CLOSURE_JOURNAL in revision.store,
    )
