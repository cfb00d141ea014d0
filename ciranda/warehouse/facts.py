"""Attendance, finance and enrolment fact tables."""

from collections import ChainMap
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from ciranda.functions.dates import date_key, in_calendar, start_of_day, month_label
from ciranda.functions.numbers import flag
from ciranda.operators.keysets import build_key_bitmap, anti_join_bitmaps
from ciranda.operators.merge import filter_new_rows, upsert
from ciranda.operators.numbering import ROW_IN_PARTITION_SQL
from ciranda.operators.partitioning import repartition_by_row_count
from ciranda.operators.relational import lookup, scalar, union_all
from ciranda.settings import PAYROLL_CATEGORY
from ciranda.sources.catalog import TABLES
from ciranda.sources.extracts import Tables
from ciranda.sources.store import Store, get_month_partitions, get_quarantine_name
from ciranda.sources.views import (
    to_transactions,
    deduplicate_attendance,
    select_parent_columns,
)
from ciranda.sources.workspace import materialize
from ciranda.warehouse.dimensions import (
    CATEGORY,
    CLASS,
    PROGRAMME,
    STAFF,
    STUDENT,
    STUDENT_VERSIONS,
    Dimension,
)

_REJECTION_COLUMNS = ("data_fato", "motivo", "registro")
_VERSION_COLUMNS = ("versions", "ready")
_MOVEMENT_TABLES = ("tb_gasto", "tb_pagamento_funcionario")
_FLAGGED_STATUSES = ("cancelada", "concluida", "ativa")

# Primary key bits reserved for the partition id of the writing task: supports up to 16 million tasks.
_TASK_BITS = 24


@dataclass(frozen=True)
class Fact:
    """Definition and load logic of a fact table.

    ``candidates`` takes the operational tables, the star schema and the run date, and returns one row per source
    record: the fact's columns, followed by those from ``_build_rejection_columns``. A regular load updates only
    the ``refreshed`` columns of existing rows.

    Candidates that are not already partitioned by row count are repartitioned before sorting. For those,
    ``source_keys`` returns the key of each source record, so they can be counted without running their joins.
    """

    name: str
    source: str
    natural_key: tuple[str, ...]
    date_key: str
    dimensions: tuple[Dimension, ...]
    candidates: Callable[[Tables, Tables, date], DataFrame]
    partition_by: str | None = None
    refreshed: tuple[str, ...] = ()
    sorted_files: bool = True
    source_keys: Callable[[Tables], DataFrame] | None = None

    @property
    def primary_key(self) -> str:
        """Name of the primary key column, whose values are positive and immutable."""
        return f"pk_{self.name}"

    @property
    def loaded_keys(self) -> str:
        """Name of the bitmap table that tracks the source keys already loaded into an insert-only fact."""
        return f"carregados_{self.name}"

    def load(
        self, t: Tables, star: Store, run_date: date, refresh: bool = False
    ) -> DataFrame:
        """Update the fact table and its quarantine table, and return the loaded rows.

        With ``refresh``, every column of an insert-only fact's existing rows is updated to its current value.
        """
        existing_df = star.get(self.name)
        insert_only = not (refresh or self.refreshed)
        if existing_df is not None and insert_only:
            # Filter out already loaded records at the source, so only new ones are deduplicated and joined.
            new_records_df = anti_join_bitmaps(
                t[self.source], TABLES[self.source].key, star[self.loaded_keys]
            )
            t = ChainMap({self.source: new_records_df}, t)
        df = self.candidates(t, star, run_date).withColumn(
            "dt_carga", start_of_day(run_date)
        )
        # Only quarantined rows need the source record; null it out elsewhere to avoid sorting and copying it.
        df = df.withColumn("registro", when(isnotnull("motivo"), col("registro")))
        df = df.select(lit(None).cast("long").alias(self.primary_key), "*")
        columns = [column for column in df.columns if column not in _REJECTION_COLUMNS]
        rejected_columns = [*self.natural_key, *_REJECTION_COLUMNS]
        if existing_df is None or insert_only:
            if self.sorted_files and self.source_keys:
                key = self.natural_key[-1]
                df = repartition_by_row_count(
                    df, key, like=self.source_keys(t).toDF(key)
                )
            df, is_rejected = self._laid_out(df, star), isnotnull("motivo")
            return star.append_or_quarantine(
                self.name, df, is_rejected, columns, rejected_columns, self.partition_by
            )
        df = materialize(df)
        valid_df = df.filter("motivo IS NULL")
        rejected_df = df.filter("motivo IS NOT NULL")
        if self.refreshed:
            # Existing rows keep their date and keys, so refresh them even if the record would now be rejected.
            # Materialize this lookup because the merge scans its batch several times.
            matched_df = materialize(
                rejected_df.join(existing_df, list(self.natural_key), "left_semi")
            )
            valid_df = valid_df.unionByName(matched_df)
            rejected_df = filter_new_rows(rejected_df, matched_df, self.natural_key)
        star.replace(
            get_quarantine_name(self.name), rejected_df.selectExpr(*rejected_columns)
        )
        return self._upsert(
            star,
            valid_df.selectExpr(*columns),
            [*(self.refreshed or columns[1:]), "dt_carga"],
        )

    def note_loaded(
        self,
        star: Store,
        loaded_df: DataFrame,
        max_primary_key: int | None,
        refresh: bool,
    ) -> None:
        """Record the loaded keys and the primary key high-water mark, so the next load need not scan the fact."""
        star.marks[self.primary_key] = max(
            max_primary_key or 0, star.marks.get(self.primary_key, 0)
        )
        if not self.refreshed and refresh:
            star.replace(
                self.loaded_keys, build_key_bitmap(star[self.name], *self.natural_key)
            )
        elif not self.refreshed:
            star.append(
                self.loaded_keys, build_key_bitmap(loaded_df, *self.natural_key)
            )

    def _laid_out(self, df: DataFrame, star: Store) -> DataFrame:
        """Sort within partitions if ``sorted_files`` is set and assign missing primary keys, without a shuffle.

        A new key combines the row's index in its partition with the partition id, so keys are unique but have gaps.
        """
        if self.sorted_files:
            df = df.sortWithinPartitions(
                *filter(None, [self.partition_by]), *self.natural_key
            )
        base_key_sql = f"{star.marks.get(self.primary_key, 0)}L + 1 + shiftleft({ROW_IN_PARTITION_SQL}, {_TASK_BITS})"
        return df.withColumn(
            self.primary_key,
            expr(f"nvl({self.primary_key}, {base_key_sql} + spark_partition_id())"),
        )

    def _upsert(
        self, star: Store, batch_df: DataFrame, update_columns: list[str]
    ) -> DataFrame:
        """Upsert the batch into the fact table and return the rewritten rows.

        If the fact is partitioned by month, only partitions that contain or receive a batch key are rewritten.
        """
        existing_df = star[self.name]
        key = list(self.natural_key)
        month_column = self.partition_by
        if not month_column:
            star.replace(
                self.name,
                self._laid_out(
                    upsert(existing_df, batch_df, key, update_columns), star
                ),
            )
            return star[self.name]
        months = get_month_partitions(batch_df, month_column)
        other_months_df = existing_df.filter(
            ~col(month_column).isin([month for month in months if month])
        )
        if not other_months_df.isEmpty():
            months += get_month_partitions(
                other_months_df.select(month_column, *key).join(
                    batch_df.select(*key), key
                ),
                month_column,
            )
        target_df = existing_df.filter(col(month_column).isin(months))
        merged_df = upsert(
            target_df,
            repartition_by_row_count(
                batch_df, *key, like=target_df[key].union(batch_df[key])
            ),
            key,
            update_columns,
        )
        star.replace_partitions(
            self.name, self._laid_out(merged_df, star), month_column, months
        )
        return star[self.name].filter(col(month_column).isin(months))


def _build_rejection_columns(
    source_df: DataFrame, date_column: str, **rules: str
) -> list[Column]:
    """Build columns for the record date, the rejection reason (null if valid) and the original record.

    The reason is the name of the first matching rule in ``rules``, or else a date outside the calendar range.
    """
    reasons = [when(expr(condition), reason) for reason, condition in rules.items()]
    reasons.append(when(~in_calendar(date_column), "fora_do_calendario"))
    values = col(date_column), coalesce(*reasons), struct(*source_df.columns)
    return [
        value.alias(name)
        for name, value in zip(_REJECTION_COLUMNS, values, strict=True)
    ]


def _build_attendance(
    t: Tables, star: Tables, class_keys_df: DataFrame, versioned: bool = False
) -> DataFrame:
    """Build attendance rows with the student key and the surrogate keys in ``class_keys_df`` for each ``fk_turma``.

    Keys are resolved per enrolment first, so attendance itself is joined only once. If ``versioned``, that
    join also adds the columns from ``_get_student_versions``, and ``registro`` includes the creation timestamp.
    """
    enrolments_df = (
        select_parent_columns(t, "tb_matricula", "fk_aluno", "fk_turma")
        .join(STUDENT.keys(star, "fk_aluno"), "fk_aluno", "left")
        .transform(lookup, class_keys_df, "fk_turma", "left")
    )
    audit_columns, version_columns = (), ()
    if versioned:
        enrolments_df = lookup(
            enrolments_df,
            _get_student_versions(t, star, "fk_matricula"),
            "fk_matricula",
            "left",
        )
        audit_columns = ("data_criacao",)
        version_columns = _VERSION_COLUMNS
    attendance_df = deduplicate_attendance(
        t["tb_frequencia"],
        "fk_matricula",
        "data_aula",
        "presente",
        "motivo_falta",
        *audit_columns,
    )
    return attendance_df.join(enrolments_df, "fk_matricula", "left").select(
        col("pk_frequencia").alias("nk_frequencia"),
        col("fk_matricula").alias("nk_matricula"),
        date_key("data_aula").alias("sk_tempo"),
        "sk_aluno",
        *class_keys_df.drop("fk_turma").columns,
        flag("presente").alias("presente"),
        flag("NOT presente").alias("ausente"),
        "motivo_falta",
        month_label("data_aula").alias("mes_referencia"),
        *_build_rejection_columns(
            attendance_df,
            "data_aula",
            matricula_desconhecida="fk_aluno IS NULL",
            aluno_desconhecido="sk_aluno IS NULL",
            turma_desconhecida="sk_turma IS NULL",
        ),
        *version_columns,
    )


def _build_attendance_by_class(t: Tables, star: Tables, run_date: date) -> DataFrame:
    return _build_attendance(t, star, CLASS.keys(star, "fk_turma"))


def _build_attendance_by_teacher(
    t: Tables, star: Tables, run_date: date, versioned: bool = False
) -> DataFrame:
    """Attribute attendance to the class's teacher with the lowest id, falling back to the lowest staff id overall."""
    teachers_df = (
        t["tb_professor_turma"]
        .groupBy("fk_turma")
        .agg(F.min("fk_funcionario").alias("fk_funcionario"))
        .join(STAFF.keys(star, "fk_funcionario"), "fk_funcionario")
    )
    teacher_key = coalesce(
        "sk_funcionario",
        scalar(star[STAFF.name], "min_by(sk_funcionario, nk_funcionario)"),
    )
    classes_df = CLASS.keys(star, "fk_turma").join(teachers_df, "fk_turma", "left")
    return _build_attendance(
        t,
        star,
        classes_df.select("fk_turma", "sk_turma", teacher_key.alias("sk_funcionario")),
        versioned,
    )


def _build_finance(t: Tables, star: Tables, run_date: date) -> DataFrame:
    """Build finance rows. Expenses use their transfer's reference month, and payments use their own.

    Reference months are free text and may be null or malformed, so the fact is partitioned by transaction
    month instead. Expenses and payments each join only the dimensions they need, to avoid join key skew.
    """
    transfers_df = select_parent_columns(
        t, "tb_repasse", "nome_programa", col("mes_referencia").alias("mes_repasse")
    )
    transfers_df = transfers_df.join(
        PROGRAMME.keys(star, "nome_programa"), "nome_programa"
    )
    expenses_df, payroll_df = (to_transactions(t[name]) for name in _MOVEMENT_TABLES)
    categories_df = CATEGORY.keys(star, "nome_categoria")
    payroll_category_key = scalar(
        categories_df.filter(col("nome_categoria") == PAYROLL_CATEGORY),
        "min(sk_categoria)",
    )
    transactions_df = union_all(
        [
            lookup(expenses_df, categories_df, "nome_categoria", "left").withColumn(
                "sk_funcionario", expr("bigint(NULL)")
            ),
            lookup(
                payroll_df, STAFF.keys(star, "fk_funcionario"), "fk_funcionario", "left"
            ).withColumn("sk_categoria", payroll_category_key),
        ]
    )
    is_payroll = "tipo_movimento = 'pagamento'"
    return lookup(transactions_df, transfers_df, "fk_repasse", "left").select(
        "tipo_movimento",
        col("pk_despesa").alias("nk_movimento"),
        date_key("data_despesa").alias("sk_tempo"),
        col("fk_repasse").alias("nk_repasse"),
        "sk_programa",
        "sk_categoria",
        "sk_funcionario",
        col("valor").alias("valor_movimento"),
        expr(f"if({is_payroll}, mes_referencia, mes_repasse) AS mes_referencia"),
        month_label("data_despesa").alias("mes_movimento"),
        *_build_rejection_columns(
            expenses_df,
            "data_despesa",
            repasse_desconhecido="sk_programa IS NULL",
            funcionario_desconhecido=f"{is_payroll} AND sk_funcionario IS NULL",
        ),
    )


def _build_enrolment(t: Tables, star: Tables, run_date: date) -> DataFrame:
    """Build enrolment rows, measuring the duration up to the run date when there is no end date."""
    enrolments_df = t["tb_matricula"]
    return (
        enrolments_df.join(STUDENT.keys(star, "fk_aluno"), "fk_aluno", "left")
        .join(CLASS.keys(star, "fk_turma"), "fk_turma", "left")
        .select(
            col("pk_matricula").alias("nk_matricula"),
            date_key("data_matricula").alias("sk_tempo_inicio"),
            date_key("data_encerramento").alias("sk_tempo_fim"),
            "sk_aluno",
            "sk_turma",
            "situacao_matricula",
            expr(
                f"datediff(coalesce(data_encerramento, DATE'{run_date}'), data_matricula) AS dias_matriculado"
            ),
            *(
                flag(f"situacao_matricula = '{status}'").alias(f"fl_{status}")
                for status in _FLAGGED_STATUSES
            ),
            *_build_rejection_columns(
                enrolments_df,
                "data_matricula",
                aluno_desconhecido="sk_aluno IS NULL",
                turma_desconhecida="sk_turma IS NULL",
            ),
        )
    )


def _get_student_versions(t: Tables, star: Tables, key_alias: str) -> DataFrame:
    """Return each enrolment's key as ``key_alias``, its student's ``versions`` and its earliest load date, ``ready``.

    ``ready`` is the latest creation date of the enrolment, its student and its class. The calendar bounds the
    number of versions per student, so they are collected into an array to avoid join fan-out.
    """
    versions = star[STUDENT.name].groupBy(col("nk_aluno").alias("fk_aluno"))
    versions = versions.agg(
        collect_list(struct("dt_inicio", "sk_aluno")).alias("versions")
    )
    return (
        t["tb_matricula"]
        .join(versions, "fk_aluno")
        .transform(
            lookup,
            select_parent_columns(
                t, "tb_turma", col("data_criacao").alias("class_entered")
            ),
            "fk_turma",
        )
        .selectExpr(
            f"pk_matricula AS {key_alias}",
            "versions",
            "greatest(date(data_criacao), date(class_entered), array_min(versions.dt_inicio)) AS ready",
        )
    )


def _resolve_student_version(df: DataFrame) -> DataFrame:
    """Set ``sk_aluno`` to the student version in effect on ``data_carga``, the row's earliest load date."""
    return (
        df.withColumn(
            "data_carga", expr("greatest(date(registro.data_criacao), ready)")
        )
        .withColumn(
            "sk_aluno",
            expr(
                "array_max(filter(versions, one -> one.dt_inicio <= data_carga)).sk_aluno"
            ),
        )
        .drop(*_VERSION_COLUMNS)
    )


def _build_versioned_attendance(t: Tables, star: Tables, run_date: date) -> DataFrame:
    return _resolve_student_version(
        _build_attendance_by_teacher(t, star, run_date, versioned=True)
    )


def _build_versioned_enrolment(t: Tables, star: Tables, run_date: date) -> DataFrame:
    versions_df = _get_student_versions(t, star, "nk_matricula")
    return _resolve_student_version(
        lookup(_build_enrolment(t, star, run_date), versions_df, "nk_matricula", "left")
    )


ATTENDANCE = Fact(
    "ft_frequencia",
    source="tb_frequencia",
    natural_key=("nk_frequencia",),
    date_key="sk_tempo",
    dimensions=(STUDENT, CLASS, STAFF),
    candidates=_build_attendance_by_teacher,
    partition_by="mes_referencia",
)
FINANCE = Fact(
    "ft_financeiro",
    source="tb_despesa",
    natural_key=("tipo_movimento", "nk_movimento"),
    date_key="sk_tempo",
    dimensions=(PROGRAMME, CATEGORY, STAFF),
    candidates=_build_finance,
    partition_by="mes_movimento",
    refreshed=("valor_movimento",),
    source_keys=lambda t: union_all(
        t[name].select("pk_despesa") for name in _MOVEMENT_TABLES
    ),
)
ENROLMENT = Fact(
    "ft_matricula",
    source="tb_matricula",
    natural_key=("nk_matricula",),
    date_key="sk_tempo_inicio",
    dimensions=(STUDENT, CLASS),
    candidates=_build_enrolment,
    source_keys=lambda t: t["tb_matricula"].select("pk_matricula"),
)

FACTS = (ATTENDANCE, FINANCE, ENROLMENT)

# Attendance fact for consumers that do not use the teacher key, and so do not need the staff tables.
ATTENDANCE_WITHOUT_TEACHER = replace(
    ATTENDANCE, dimensions=(STUDENT, CLASS), candidates=_build_attendance_by_class
)

# Facts for a star schema whose student dimension tracks status history (SCD Type 2).
VERSIONED_FACTS = (
    replace(
        ENROLMENT,
        dimensions=(STUDENT_VERSIONS, CLASS),
        candidates=_build_versioned_enrolment,
    ),
    replace(
        ATTENDANCE,
        dimensions=(STUDENT_VERSIONS, CLASS, STAFF),
        candidates=_build_versioned_attendance,
    ),
)
