"""Temporary views for querying the data with Spark SQL."""

from datetime import date

from pyspark.sql import SparkSession

from ciranda.reports.classes import centre_headcount, class_occupancy
from ciranda.reports.finance import transfer_balance
from ciranda.reports.students import student_directory
from ciranda.settings import RUN_DATE
from ciranda.sources.catalog import get_declared_tables
from ciranda.sources.extracts import Source, Tables, open_tables
from ciranda.warehouse.marts import MARTS
from ciranda.warehouse.star import STAR_TABLES


def create_operational_views(
    spark: SparkSession, source: Source, run_date: date = RUN_DATE
) -> list[str]:
    """Create a view for each operational table and for the four common summary reports; return their names."""
    tables = open_tables(spark, source)
    summaries = {
        report.__name__: report(spark, tables)
        for report in (transfer_balance, class_occupancy, centre_headcount)
    }
    summaries["student_directory"] = student_directory(spark, tables, run_date=run_date)
    return _create_views(
        {table.name: tables[table.name] for table in get_declared_tables(tables)}
        | summaries
    )


def create_warehouse_views(spark: SparkSession, warehouse: Source) -> list[str]:
    """Create a view for each table of a published warehouse and for each mart; return their names."""
    star = open_tables(spark, warehouse)
    tables = {name: star[name] for name in STAR_TABLES}
    return _create_views(tables | {mart.__name__: mart(spark, star) for mart in MARTS})


def _create_views(views: Tables) -> list[str]:
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
