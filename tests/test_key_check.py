"""Tests that a single scan of a loaded fact table validates its foreign keys and finds its maximum primary key."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from ciranda.plans.history import warehouse_history_load
from ciranda.settings import RUN_DATE
from ciranda.sources.extracts import open_tables
from ciranda.sources.store import Store
from ciranda.sources.workspace import materialize
from ciranda.warehouse.facts import ENROLMENT, VERSIONED_FACTS
from ciranda.warehouse.star import (
    UnresolvedKeyError,
    load_and_publish_star,
    flag_unresolved_keys,
)
from tests.support.comparing import to_multiset, values
from tests.support.one_centre import fill_one_centre
from tests.support.tasks import get_scanned_files

pytestmark = pytest.mark.side_by_side


def test_key_check_handles_nulls_and_duplicates_in_one_scan(spark):
    star = {
        f"dim_{name}": spark.range(1, 2).toDF(f"sk_{name}")
        for name in ("tempo", "aluno", "turma")
    }
    # Synthetic fact rows: one valid, some with unresolved keys (including a duplicate), and one with all-null foreign keys.
    rows = [
        (1, 1, 1, 1),
        (2, 7, 1, 8),
        (2, 7, 1, 8),
        (3, None, 7, 1),
        (9, None, None, None),
    ]
    schema = "pk_ft_matricula long, sk_tempo_inicio int, sk_aluno long, sk_turma long"
    fact_df = materialize(spark.createDataFrame(rows, schema))
    keys_df = flag_unresolved_keys(fact_df, ENROLMENT, star)
    assert sorted(get_scanned_files(keys_df)) == sorted(get_scanned_files(fact_df))
    unresolved_df = keys_df.filter("unresolved").select("dimensao", "chave")
    assert to_multiset(unresolved_df) == to_multiset(
        [("dim_tempo", 7), ("dim_aluno", 7), ("dim_turma", 8)]
    )
    assert max(values(keys_df, "highest")) == 9
    assert flag_unresolved_keys(fact_df.filter("false"), ENROLMENT, star).isEmpty()


def test_load_fails_when_key_is_missing_from_date_dimension(spark, extracts, output):
    tables = open_tables(spark, fill_one_centre(extracts).write())
    invalid_columns = {"sk_tempo_inicio": expr("int(nk_matricula)")}
    misconfigured_fact = replace(
        ENROLMENT,
        candidates=lambda *inputs: ENROLMENT.candidates(*inputs).withColumns(
            invalid_columns
        ),
    )
    with pytest.raises(UnresolvedKeyError, match="key 1, which dim_tempo lacks"):
        load_and_publish_star(
            tables, Store(spark, output), RUN_DATE, [misconfigured_fact]
        )


def test_key_high_water_marks_are_recorded_and_preserved_after_no_op_load(
    spark, extracts, output
):
    source = fill_one_centre(extracts).write()
    for _ in range(2):
        warehouse_history_load(spark, source, output)
        store = Store(spark, output)
        for fact in VERSIONED_FACTS:
            assert store.marks[fact.primary_key] == max(
                values(store[fact.name], fact.primary_key)
            )
