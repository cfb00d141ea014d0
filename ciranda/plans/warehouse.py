"""Jobs that load the full warehouse or individual tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from ciranda.functions.dates import month_label, month_label_from_key
from ciranda.operators.concurrency import run_concurrently
from ciranda.operators.keysets import count_distinct_keys, build_key_bitmap
from ciranda.operators.relational import union_all
from ciranda.quality.totals import reconciliation_totals, row_counts
from ciranda.settings import BACKFILL_CUTOFFS, CALENDAR_END, CALENDAR_START, RUN_DATE
from ciranda.sources.extracts import Source, filter_created_before, open_tables
from ciranda.sources.store import Store, get_quarantine_name
from ciranda.warehouse.calendar import CALENDAR, load_calendar
from ciranda.warehouse.dimensions import (
    CATEGORY,
    CLASS,
    PROGRAMME,
    STAFF,
    STUDENT,
    Dimension,
)
from ciranda.warehouse.facts import ATTENDANCE, ENROLMENT, FACTS, FINANCE, Fact
from ciranda.warehouse.star import STAR_TABLES, load_and_publish_star, with_natural_keys


def warehouse_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
    refresh: bool = False,
) -> DataFrame:
    """Build or incrementally update the star schema of six dimensions and three fact tables.

    Existing rows and keys are preserved; only finance rows get a new amount and load timestamp. Statuses
    and age bands therefore go stale unless ``refresh`` is set, which also updates the other rows. Rejected
    records are quarantined with the rejection reason. Returns each table's row count.
    """
    star = load_and_publish_star(
        open_tables(spark, source, verify=True),
        Store(spark, output),
        run_date,
        refresh=refresh,
    )
    return row_counts(spark, star, STAR_TABLES)


def warehouse_incremental_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
    cutoff: date = BACKFILL_CUTOFFS[0],
) -> DataFrame:
    """Load the warehouse as of ``cutoff``, then incrementally load new and late-arriving rows.

    Returns row counts per fact table and month: stored by the initial load, added by the incremental
    load, and still rejected.
    """
    tables = open_tables(spark, source, verify=True)
    star = Store(spark, output)
    checkpoint_key = f"carga_ate/{cutoff}"
    if checkpoint_key not in star.marks:
        star.marks[checkpoint_key] = star.version + 1
        load_and_publish_star(filter_created_before(tables, cutoff), star, cutoff)
    initial_snapshot = Store(spark, star.root, version=star.marks[checkpoint_key])
    load_and_publish_star(tables, star, run_date)

    # Pre-aggregate by day so the month label is computed per day rather than per row.
    row_states = union_all(
        _classify_fact_rows(initial_snapshot, star, fact) for fact in FACTS
    )
    daily_counts = row_states.groupBy("tabela", "state", "day_key", "data_fato").count()
    month = coalesce(month_label_from_key("day_key"), month_label("data_fato"))
    return daily_counts.groupBy("tabela", month.alias("mes")).agg(
        expr(
            "nvl(sum(count) FILTER (WHERE state IN ('kept', 'dropped')), 0) AS primeira_carga"
        ),
        expr(
            "nvl(sum(CASE state WHEN 'added' THEN count WHEN 'dropped' THEN -count END), 0) AS segunda_carga"
        ),
        expr("nvl(sum(count) FILTER (WHERE state = 'rejected'), 0) AS rejeitadas"),
    )


def _classify_fact_rows(initial_snapshot: Store, star: Store, fact: Fact) -> DataFrame:
    """Return the ``state`` and date of each fact row across two snapshots and the quarantine, reading each file once."""
    state_dfs = [
        df.selectExpr(
            f"'{state}' AS state",
            f"{fact.date_key} AS day_key",
            "date(NULL) AS data_fato",
        )
        for state, df in star.changes_since(initial_snapshot, fact.name).items()
    ]
    rejected = star[get_quarantine_name(fact.name)].selectExpr(
        "'rejected' AS state", "int(NULL) AS day_key", "data_fato"
    )
    return union_all([*state_dfs, rejected]).withColumn("tabela", lit(fact.name))


def load_reconciliation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load the finance fact table and reconcile its totals with the source; rejected rows account for the difference."""
    tables = open_tables(spark, source, verify=True)
    return reconciliation_totals(
        tables, load_and_publish_star(tables, Store(spark, output), run_date, [FINANCE])
    )


def calendar_with_attendance(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Load the calendar dimension for a date range and return each date with its attendance record count."""
    star = Store(spark, output)
    load_calendar(star, first_day, last_day)
    star.publish()
    attendance_counts = (
        build_key_bitmap(
            open_tables(spark, source)["tb_frequencia"], "pk_frequencia", "data_aula"
        )
        .groupBy(col("data_aula").alias("data_completa"))
        .agg(count_distinct_keys().alias("records"))
    )
    days = star[CALENDAR].filter(col("data_completa").between(first_day, last_day))
    return days.join(attendance_counts, "data_completa", "left").selectExpr(
        *days.columns, "coalesce(records, 0) AS total_aulas"
    )


def student_dimension(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
    cutoffs: Sequence[date] = BACKFILL_CUTOFFS,
) -> DataFrame:
    """Load the student dimension (insert-only) as of each cutoff and then the run date.

    Each student keeps the age band computed on their load date.
    """
    tables = open_tables(spark, source, verify=True)
    star = Store(spark, output)
    for snapshot, load_date in [
        *((filter_created_before(tables, cutoff), cutoff) for cutoff in cutoffs),
        (tables, run_date),
    ]:
        STUDENT.load(snapshot, star, load_date)
        star.publish()
    return star[STUDENT.name]


def class_dimension(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the class dimension (insert-only), with an age-band label."""
    return _load_dimensions(spark, source, output, CLASS)[CLASS.name]


def staff_dimension(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the staff dimension (insert-only), including role names and excluding pay and tax IDs."""
    return _load_dimensions(spark, source, output, STAFF)[STAFF.name]


def programme_category_dimensions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the funding-programme and expense-category dimensions and return the members of both."""
    star = _load_dimensions(spark, source, output, PROGRAMME, CATEGORY)
    return union_all(
        star[dimension.name]
        .select(lit(dimension.name), dimension.natural_key, dimension.surrogate_key)
        .toDF("dimensao", "nome", "sk")
        for dimension in (PROGRAMME, CATEGORY)
    )


def attendance_fact(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load new attendance records with date, student, class and teacher keys, and return the fact table."""
    return _load_fact(spark, source, output, run_date, ATTENDANCE)


def finance_fact(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load expenses and payroll with date, programme, category and staff keys, and return the combined fact table."""
    return _load_fact(spark, source, output, run_date, FINANCE).drop(
        FINANCE.partition_by
    )


def enrolment_fact(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load new enrolments with days enrolled and status flags, and return the fact table."""
    return _load_fact(spark, source, output, run_date, ENROLMENT)


def _load_dimensions(
    spark: SparkSession, source: Source, output: str | None, *dimensions: Dimension
) -> Store:
    tables = open_tables(spark, source, verify=True)
    star = Store(spark, output)
    run_concurrently(
        spark,
        (partial(dimension.load, tables, star, RUN_DATE) for dimension in dimensions),
    )
    star.publish()
    return star


def _load_fact(
    spark: SparkSession, source: Source, output: str | None, run_date: date, fact: Fact
) -> DataFrame:
    star = load_and_publish_star(
        open_tables(spark, source, verify=True), Store(spark, output), run_date, [fact]
    )
    return with_natural_keys(star, fact)
