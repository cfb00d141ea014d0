"""Summary of the records rejected by the warehouse load."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ciranda.operators.relational import union_all
from ciranda.settings import RUN_DATE
from ciranda.sources.extracts import Source
from ciranda.sources.store import get_quarantine_name
from ciranda.warehouse.facts import FACTS, FINANCE
from ciranda.warehouse.star import get_or_build_star


def warehouse_rejections(
    spark: SparkSession, source: Source, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the records rejected by the last load, grouped by fact table and reason.

    For the finance fact, ``valor`` is the total rejected amount, which explains the reconciliation difference.
    """
    star = get_or_build_star(spark, source, run_date, *FACTS)
    rejected_df = union_all(
        star[get_quarantine_name(fact.name)].selectExpr(
            f"'{fact.name}' AS tabela",
            "motivo",
            f"{'registro.valor' if fact is FINANCE else 'NULL'} AS valor",
        )
        for fact in FACTS
    )
    return rejected_df.groupBy("tabela", "motivo").agg(
        count("*").alias("registros"), F.sum("valor").alias("valor")
    )
