"""Tests that an incremental load does not repeatedly scan the rows from the initial load."""

from datetime import date, datetime

import pytest

from ciranda.plans.warehouse import finance_fact, warehouse_incremental_load
from ciranda.sources.store import Store
from tests.support.comparing import to_multiset, index_by_key, values
from tests.support.one_centre import fill_one_centre
from tests.support.sessions import create_session
from tests.support.tasks import get_scanned_files

pytestmark = pytest.mark.side_by_side


def test_counts_scan_each_file_once_and_include_late_duplicate_and_undated_records(
    spark, extracts, output
):
    add = fill_one_centre(extracts).add
    late_arrival_time = datetime(2025, 5, 1)
    # Synthetic bad records: a duplicated late arrival, orphans, and rows with null dates.
    for _ in range(2):
        add("tb_frequencia", 50, data_criacao=late_arrival_time)
    add("tb_frequencia", fk_matricula=None)
    add("tb_frequencia", data_aula=None)
    add("tb_matricula", data_matricula=None)
    add("tb_gasto", data_criacao=late_arrival_time)
    add("tb_gasto", fk_repasse=999, data_despesa=date(2025, 6, 1))
    counts_df = warehouse_incremental_load(spark, extracts.write(), output)
    assert to_multiset(counts_df) == to_multiset(
        [
            ("ft_frequencia", "2025-03", 5, 1, 1),
            ("ft_frequencia", None, 0, 0, 1),
            ("ft_matricula", "2025-02", 4, 0, 0),
            ("ft_matricula", None, 1, 0, 0),
            ("ft_financeiro", "2025-03", 5, 1, 0),
            ("ft_financeiro", "2025-06", 0, 0, 1),
        ]
    )
    files = get_scanned_files(counts_df)
    assert len(files) == len(set(files))


def test_merge_scans_each_file_once_and_updates_existing_transaction_that_is_now_invalid(
    spark, extracts, output, writes
):
    spark = create_session(spark, {})
    add = fill_one_centre(extracts).add
    written_tables = writes[spark]
    finance_fact(spark, extracts.write(), output)
    # Synthetic invalid expenses: the existing one and a new one both have a null transfer key.
    del extracts.rows["tb_despesa"][0]
    existing_id = add("tb_gasto", 1, fk_repasse=None, valor=1300)
    new_id = add("tb_gasto", fk_repasse=None)
    expenses_df = finance_fact(spark, extracts.write(), output).filter(
        "tipo_movimento = 'gasto'"
    )
    assert index_by_key(expenses_df, "nk_movimento", "valor_movimento") == {
        existing_id: 1300
    }
    assert values(Store(spark, output)["quarentena_ft_financeiro"], "nk_movimento") == [
        new_id
    ]
    files = get_scanned_files(written_tables["ft_financeiro"])
    assert len(files) == len(set(files))
