"""The five dimensions built from the operational tables."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit, to_date, when

from ciranda.functions.dates import age_on, age_band_label, class_band_label
from ciranda.functions.identifiers import student_code
from ciranda.operators.merge import merge_history, filter_new_rows, update_rows
from ciranda.operators.numbering import with_surrogate_keys
from ciranda.operators.relational import scalar, top_n_per_group
from ciranda.settings import PAYROLL_CATEGORY
from ciranda.sources.catalog import CHANGE_FEED, STUDENT_STATUSES, TABLES
from ciranda.sources.extracts import Tables
from ciranda.sources.store import Store
from ciranda.sources.views import get_stacked_extract

_OUT_OF_RANGE_BAND = "Fora da faixa"


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition.

    ``members`` builds its rows from the operational tables for a given run date, without surrogate keys.
    """

    name: str
    surrogate_key: str
    natural_key: str
    members: Callable[[Tables, date], DataFrame]

    def load(
        self, t: Tables, star: Store, run_date: date, refresh: bool = False
    ) -> None:
        """Insert new members, assigning surrogate keys in natural key order.

        Existing members keep their surrogate key and validity columns. Their other attributes are
        overwritten (SCD Type 1) only when ``refresh`` is set.
        """
        members_df = self.members(t, run_date)
        existing_df = star.get(self.name)
        new_df = filter_new_rows(members_df, existing_df, [self.natural_key])
        new_df = with_surrogate_keys(
            new_df, self.surrogate_key, [self.natural_key], existing_df
        )
        new_df = new_df.selectExpr(self.surrogate_key, *members_df.columns)
        if refresh and existing_df is not None:
            attributes_df = members_df.drop("dt_inicio", "dt_fim", "fl_atual")
            star.replace(
                self.name,
                update_rows(existing_df, attributes_df, self.natural_key).union(new_df),
            )
        else:
            star.append(self.name, new_df)

    def keys(self, star: Tables, natural_key_alias: str) -> DataFrame:
        """Return a lookup from the aliased natural key to the surrogate key of each member's current version."""
        dimension_df = star[self.name]
        current_df = (
            dimension_df.filter("fl_atual")
            if "fl_atual" in dimension_df.columns
            else dimension_df
        )
        return current_df.selectExpr(
            f"{self.natural_key} AS {natural_key_alias}", self.surrogate_key
        )


class _StatusHistoryDimension(Dimension):
    """An SCD Type 2 student dimension that tracks status changes from each student's creation date.

    Each version's age band is computed as of its start date.
    """

    def load(
        self, t: Tables, star: Store, run_date: date, refresh: bool = False
    ) -> None:
        super().load(t, star, run_date)
        existing_df = star[self.name]
        merged_df = merge_history(
            existing_df, get_status_changes(t), self.natural_key, self.surrogate_key
        )
        birth_dates_df = t["tb_aluno"].selectExpr(
            "pk_aluno AS nk_aluno", "data_nascimento"
        )
        with_age_df = merged_df.join(birth_dates_df, "nk_aluno", "left").withColumn(
            "idade", age_on("data_nascimento", "dt_inicio")
        )
        is_new = (col("sk_aluno") > scalar(existing_df, "max(sk_aluno)")) & isnotnull(
            "idade"
        )
        age_band = when(
            is_new, coalesce(age_band_label("idade"), lit(_OUT_OF_RANGE_BAND))
        ).otherwise(col("faixa_etaria"))
        star.replace(
            self.name,
            with_age_df.withColumn("faixa_etaria", age_band).select(
                existing_df.columns
            ),
        )


def get_status_changes(t: Tables) -> DataFrame:
    """Return the latest valid status update per student and day from the change feed."""
    updates_df = (
        t[CHANGE_FEED]
        .filter("operacao = 'alterar_situacao'")
        .filter(col("situacao").isin(*STUDENT_STATUSES))
        .selectExpr(
            "fk_aluno AS nk_aluno",
            "date(recebido_em) AS dt_inicio",
            "situacao AS situacao_aluno",
            "seq",
        )
    )
    return top_n_per_group(updates_df, ["nk_aluno", "dt_inicio"], [desc("seq")]).drop(
        "seq"
    )


def _build_students(t: Tables, run_date: date) -> DataFrame:
    return _build_students_as_of(t, lit(run_date))


def _build_students_at_creation(t: Tables, run_date: date) -> DataFrame:
    return _build_students_as_of(t, to_date("data_criacao"))


def _build_students_as_of(t: Tables, start_date: Column) -> DataFrame:
    return (
        t["tb_aluno"]
        .withColumn("dt_inicio", start_date)
        .withColumn("idade", age_on("data_nascimento", "dt_inicio"))
        .withColumns(
            {"codigo_aluno": student_code("pk_aluno"), "band": age_band_label("idade")}
        )
        .selectExpr(
            "pk_aluno AS nk_aluno",
            "codigo_aluno",
            "nome_aluno",
            "sexo",
            "raca_cor",
            f"coalesce(band, '{_OUT_OF_RANGE_BAND}') AS faixa_etaria",
            "situacao_aluno",
            "dt_inicio",
            "date(NULL) AS dt_fim",
            "true AS fl_atual",
        )
    )


def _build_classes(t: Tables, run_date: date) -> DataFrame:
    return t["tb_turma"].select(
        col("pk_turma").alias("nk_turma"),
        "nome_turma",
        "turno",
        class_band_label().alias("faixa_etaria"),
        "faixa_etaria_inicio",
        "faixa_etaria_fim",
        "capacidade_max",
        "ano_letivo",
        "status_turma",
    )


def _build_staff(t: Tables, run_date: date) -> DataFrame:
    """Build the staff dimension, omitting pay, tax IDs and contact details to keep them out of the warehouse."""
    return t["tb_funcionario"].selectExpr(
        "pk_funcionario AS nk_funcionario",
        "nome_funcionario",
        "nome_cargo AS cargo",
        "tipo_vinculo",
        "carga_horaria_semanal",
        "status_funcionario",
    )


def _build_programmes(t: Tables, run_date: date) -> DataFrame:
    return _merge_reference_data(
        t["tb_repasse"].select("nome_programa"), t, "tb_programa_social"
    )


def _build_categories(t: Tables, run_date: date) -> DataFrame:
    """Build the expense category dimension. Payroll is always included, as its rows have no category of their own."""
    categories_df = (
        get_stacked_extract(t, "tb_despesa").select("nome_categoria").dropna()
    )
    payroll_df = categories_df.sparkSession.range(1, numPartitions=1).select(
        lit(PAYROLL_CATEGORY)
    )
    return _merge_reference_data(
        categories_df.union(payroll_df), t, "tb_categoria_gastos"
    )


def _merge_reference_data(
    names_df: DataFrame, t: Tables, reference_table: str
) -> DataFrame:
    """Full outer join the distinct names with an optional reference table.

    Each name takes its key and description from the matching reference row with the lowest key.
    """
    (name_col,), primary_key = names_df.columns, TABLES[reference_table].key
    members_df = names_df.distinct().selectExpr(
        name_col, f"bigint(NULL) AS {primary_key}", "string(NULL) AS descricao"
    )
    if reference_table in t:
        reference_df = top_n_per_group(
            t[reference_table].select(members_df.columns).dropna(subset=name_col),
            [name_col],
            [primary_key],
        )
        members_df = members_df.select(name_col).join(reference_df, name_col, "full")
    return members_df.withColumnRenamed(primary_key, primary_key.replace("pk_", "nk_"))


STUDENT = Dimension("dim_aluno", "sk_aluno", "nk_aluno", _build_students)
STUDENT_VERSIONS = _StatusHistoryDimension(
    "dim_aluno", "sk_aluno", "nk_aluno", _build_students_at_creation
)
CLASS = Dimension("dim_turma", "sk_turma", "nk_turma", _build_classes)
STAFF = Dimension("dim_funcionario", "sk_funcionario", "nk_funcionario", _build_staff)
PROGRAMME = Dimension(
    "dim_programa_social", "sk_programa", "nome_programa", _build_programmes
)
CATEGORY = Dimension(
    "dim_categoria_gastos", "sk_categoria", "nome_categoria", _build_categories
)

DIMENSIONS = (STUDENT, CLASS, STAFF, PROGRAMME, CATEGORY)
