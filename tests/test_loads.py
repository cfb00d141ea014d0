"""Tests for the tables that load and maintenance jobs write to the store."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from ciranda.plans.maintenance import (
    delete_students_cascade,
    delete_transfers_set_null,
    remap_student_keys,
)
from ciranda.plans.students import student_defaults, student_intake
from ciranda.sources.extracts import open_tables
from ciranda.sources.store import Store
from tests.support.comparing import to_multiset, index_by_key, values
from tests.support.extracts import birth_date_for_age, make_valid_cpf
from tests.support.generated import fill_random_extracts
from tests.support.one_centre import fill_one_centre

pytestmark = pytest.mark.side_by_side


def test_malformed_forms_are_quarantined_with_raw_payload(spark, extracts, output):
    # Synthetic, deliberately malformed form payloads.
    payloads = [
        None,
        "",
        "[]",
        '"text"',
        '{"sexo": "Fem',
        "{'sexo': 1}",
        "{} {}",
        "{},{}",
        "{}]",
        '{"sexo": NaN}',
    ]
    malformed_by_seq = {
        extracts.feed("inserir_aluno", dados=payload): payload for payload in payloads
    }
    extracts.feed("inserir_aluno", dados=' {"nis_aluno": 12, "raca_cor": null}\n')
    result = student_defaults(spark, extracts.write(), output)
    assert values(result, "nis_aluno", "sexo", "raca_cor", "situacao_aluno") == [
        ("12", None, None, "ativo")
    ]
    assert (
        index_by_key(Store(spark, output)["quarentena_formularios"], "seq", "dados")
        == malformed_by_seq
    )


def test_student_delete_cascades_two_levels_unless_blocked_by_alert(
    spark, extracts, output
):
    fill_one_centre(extracts)
    for student_id in (1, 3, 3, 4, 99, None):
        extracts.feed("excluir_aluno", fk_aluno=student_id)
    result = delete_students_cascade(spark, extracts.write(), output)
    assert to_multiset(result) == to_multiset(
        [
            (1, "excluido", 1, 2, 0, 1, 0),
            (3, "excluido", 1, 1, 0, 1, 1),
            (4, "bloqueado", 0, 0, 0, 0, 0),
        ]
    )
    store = Store(spark, output)
    for table, column in [
        ("tb_aluno", "pk_aluno"),
        ("tb_matricula", "fk_aluno"),
        ("tb_frequencia", "fk_matricula"),
        ("tb_aluno_responsavel", "fk_aluno"),
    ]:
        assert sorted(values(store[table], column)) == [2, 4], table
    assert store["tb_vinculo_familiar"].isEmpty() and store["tb_lista_espera"].isEmpty()


def test_transfer_delete_sets_attendance_foreign_key_to_null(spark, extracts, output):
    fill_one_centre(extracts)
    unused_id = extracts.add("tb_repasse")
    extracts.add("tb_frequencia", fk_repasse=unused_id)
    for transfer_id in (1, unused_id):
        extracts.feed("excluir_repasse", fk_repasse=transfer_id)
    assert to_multiset(
        delete_transfers_set_null(spark, extracts.write(), output)
    ) == to_multiset([(1, "bloqueado", 5, 0), (unused_id, "excluido", 0, 1)])
    store = Store(spark, output)
    assert values(store["tb_repasse"], "pk_repasse") == [1]
    assert index_by_key(store["tb_frequencia"], "pk_frequencia", "fk_repasse") == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: None,
        6: None,
    }


def test_key_remap_cascades_and_records_rejection_reasons(spark, extracts, output):
    fill_one_centre(extracts)
    key_changes = [
        (4, 2**40),
        (4, 50),
        (3, 2**40),
        (3, 51),
        (2, 1),
        (2, None),
        (99, 52),
    ]
    for student_id, new_key in key_changes:
        extracts.feed("trocar_chave", fk_aluno=student_id, nova_chave=new_key)
    remap_student_keys(spark, extracts.write(), output)
    store = Store(spark, output)
    for table, column in [
        ("tb_aluno", "pk_aluno"),
        ("tb_matricula", "fk_aluno"),
        ("tb_aluno_responsavel", "fk_aluno"),
    ]:
        assert sorted(values(store[table], column)) == [1, 2, 3, 2**40], table
    assert values(store["tb_alerta"], "fk_aluno") == [2**40]
    assert values(store["tb_vinculo_familiar"], "fk_aluno", "fk_aluno_2") == [
        (3, 2**40)
    ]
    assert values(store["quarentena_trocas_chave"].orderBy("seq"), "resultado") == [
        "aluno_repetido",
        "chave_repetida",
        "aluno_repetido",
        "chave_em_uso",
        "chave_nula",
        "aluno_desconhecido",
    ]


def make_registration_form() -> str:
    """Return a valid JSON registration form for a synthetic student."""
    ids = {"nis_aluno": "77777777770", "cpf_aluno": make_valid_cpf(777)}
    return json.dumps(
        {
            "nome_aluno": "New",
            "sexo": "Feminino",
            "data_nascimento": str(birth_date_for_age(9)),
        }
        | ids
    )


@pytest.mark.parametrize("copies", [3, 20_000])
@pytest.mark.parametrize("job", [delete_students_cascade, delete_transfers_set_null])
def test_deletes_preserve_duplicates_in_unrelated_attendance(
    spark, extracts, output, job, copies
):
    extracts.feed("excluir_aluno", fk_aluno=fill_one_centre(extracts).add("tb_aluno"))
    extracts.feed("excluir_repasse", fk_repasse=extracts.add("tb_repasse"))
    rows = extracts.rows["tb_frequencia"]
    rows += rows[:1] * copies + rows[1:2]
    assert values(job(spark, extracts.write(), output), "resultado") == ["excluido"]
    assert to_multiset(
        Store(spark, output)["tb_frequencia"].drop("mes_aula")
    ) == to_multiset(rows)


def test_intake_rejects_forms_with_trailing_text(spark, extracts):
    for suffix in (",{}]", ",null] junk", ',{"end":null}]', "]", "  \n"):
        extracts.feed("inserir_aluno", dados=make_registration_form() + suffix)
    outcomes = index_by_key(student_intake(spark, extracts.write()), "seq", "resultado")
    assert outcomes == {
        1: "ilegivel",
        2: "ilegivel",
        3: "ilegivel",
        4: "ilegivel",
        5: "inserido",
    }


def test_deleted_key_is_not_reused_with_store_as_source(spark, extracts, output):
    extracts.add("tb_turma")
    extracts.add("tb_aluno")
    extracts.feed("excluir_aluno", fk_aluno=extracts.add("tb_aluno"))
    extracts.feed("inserir_aluno", dados=make_registration_form())
    delete_students_cascade(spark, extracts.write(), output)
    assert values(student_intake(spark, output, output), "pk_aluno") == [3]
    tables = open_tables(spark, output)
    assert sorted(values(tables["tb_aluno"], "pk_aluno")) == [1, 3] and values(
        tables["tb_turma"], "pk_turma"
    ) == [1]
