from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from ciranda.plans.warehouse import (
    calendar_with_attendance,
    programme_category_dimensions,
    warehouse_load,
)
from ciranda.settings import RUN_DATE
from ciranda.sources.extracts import open_tables
from ciranda.sources.store import Store
from ciranda.warehouse.facts import ENROLMENT
from ciranda.warehouse.star import UnresolvedKeyError, load_and_publish_star
from tests.support.comparing import index_by_key
from tests.support.one_centre import fill_one_centre

pytestmark = pytest.mark.side_by_side


def test_incremental_load_preserves_existing_rows_unless_refreshed(
    spark, extracts, output
):
    fill_one_centre(extracts).add("tb_gasto", data_despesa=date(2025, 1, 5))
    orphan_id = extracts.add("tb_matricula", fk_aluno=0)
    warehouse_load(spark, extracts.write(), output)
    initial_store = Store(spark, output)
    rejected_df = initial_store["quarentena_ft_matricula"].select(
        "nk_matricula", "motivo", "registro.fk_aluno"
    )
    assert index_by_key(rejected_df, "nk_matricula", "motivo", "fk_aluno") == {
        orphan_id: ("aluno_desconhecido", 0)
    }

    extracts.add("tb_aluno", 0)
    extracts.rows["tb_aluno"][0].update(situacao_aluno="inativo")
    extracts.rows["tb_matricula"][0].update(situacao_matricula="cancelada")
    extracts.rows["tb_frequencia"][0].update(data_aula=date(2025, 4, 1))
    extracts.rows["tb_despesa"][0].update(
        valor=Decimal(1250), data_despesa=date(2025, 5, 1)
    )
    extracts.rows["tb_despesa"].pop()

    def get_first_rows(store: Store) -> tuple:
        expenses_df = store["ft_financeiro"].filter("tipo_movimento = 'gasto'")
        return (
            index_by_key(
                store["dim_aluno"],
                "nk_aluno",
                "sk_aluno",
                "situacao_aluno",
                "dt_inicio",
            )[1],
            index_by_key(store["ft_matricula"], "nk_matricula", "fl_ativa")[1],
            index_by_key(store["ft_frequencia"], "nk_frequencia", "mes_referencia")[1],
            index_by_key(
                expenses_df, "nk_movimento", "valor_movimento", "sk_tempo", "dt_carga"
            )[1],
        )

    warehouse_load(spark, extracts.write(), output, run_date=date(2025, 9, 1))
    incremental_store = Store(spark, output)
    assert get_first_rows(incremental_store) == (
        (1, "ativo", RUN_DATE),
        1,
        "2025-03",
        (1250, 20250310, datetime(2025, 9, 1)),
    )
    assert (
        index_by_key(incremental_store["ft_matricula"], "nk_matricula", "sk_aluno")[
            orphan_id
        ]
        == 5
    )
    assert incremental_store["quarentena_ft_matricula"].isEmpty()
    assert incremental_store.folders("ft_frequencia") == initial_store.folders(
        "ft_frequencia"
    )
    january_folder = initial_store.folders("ft_financeiro")[0]
    assert january_folder.endswith(
        "mes_movimento=2025-01"
    ) and january_folder in incremental_store.folders("ft_financeiro")

    warehouse_load(
        spark, extracts.write(), output, run_date=date(2025, 9, 2), refresh=True
    )
    refreshed_store = Store(spark, output)
    assert get_first_rows(refreshed_store) == (
        (1, "inativo", RUN_DATE),
        0,
        "2025-04",
        (1250, 20250310, datetime(2025, 9, 2)),
    )


def test_load_with_unresolved_key_is_not_published(spark, extracts, output):
    tables = open_tables(spark, fill_one_centre(extracts).write())
    invalid_fact = replace(
        ENROLMENT,
        candidates=lambda *args: ENROLMENT.candidates(*args).withColumn(
            "sk_turma", lit(77)
        ),
    )
    with pytest.raises(UnresolvedKeyError, match="key 77, which dim_turma lacks"):
        load_and_publish_star(tables, Store(spark, output), RUN_DATE, [invalid_fact])
    assert Store(spark, output).version == 0


def test_date_dimension_appends_only_missing_days(spark, extracts, output):
    source = extracts.write()
    for first_day, last_day, expected_count in [(2, 1, 0), (1, 3, 3), (3, 4, 2)]:
        date_range = {
            "first_day": date(2021, 1, first_day),
            "last_day": date(2021, 1, last_day),
        }
        assert (
            calendar_with_attendance(spark, source, output, **date_range).count()
            == expected_count
        )
    assert index_by_key(
        Store(spark, output)["dim_tempo"],
        "sk_tempo",
        "semana_ano",
        "nome_dia_semana",
        "dia_util",
    ) == {
        20210101: (53, "Sexta", True),
        20210102: (53, "Sabado", False),
        20210103: (53, "Domingo", False),
        20210104: (1, "Segunda", True),
    }


def test_programme_dimension_gets_key_and_description_from_lookup_table(
    spark, extracts, output
):
    for name in ("Meals", "Music"):
        extracts.add("tb_repasse", nome_programa=name)
    extracts.add(
        "tb_programa_social", 7, nome_programa="Meals", descricao="School lunches"
    )
    extracts.add("tb_programa_social", 8, nome_programa="Sport")
    programme_category_dimensions(spark, extracts.write(), output)
    members = index_by_key(
        Store(spark, output)["dim_programa_social"],
        "nome_programa",
        "nk_programa",
        "descricao",
    )
    assert members == {
        "Meals": (7, "School lunches"),
        "Music": (None, None),
        "Sport": (8, None),
    }
