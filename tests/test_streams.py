"""Tests that streaming results are independent of batch boundaries, redelivery and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import pairwise
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from ciranda.settings import QUEUE_LIMIT, RUN_DATE
from ciranda.sources.catalog import CHANGE_FEED, TABLES
from ciranda.sources.extracts import stream_extract
from ciranda.sources.store import Store
from ciranda.streaming.attendance import (
    attendance_ingest_stream,
    attendance_risk_stream,
)
from ciranda.streaming.enrolment import enrolment_feed_stream
from ciranda.streaming.finance import transfer_balance_stream
from ciranda.streaming.ingest import guarded_ingest_stream
from ciranda.streaming.runner import run_stream_to_store
from tests.support import generated
from tests.support.comparing import assert_matches_sql, to_multiset, index_by_key
from tests.support.extracts import birth_date_for_age
from tests.support.models import ReferenceModel, compute_load_outcomes

pytestmark = pytest.mark.side_by_side


def run_until_crash(stream, spark, source: str, output: str, **options) -> None:
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        stream(spark, source, output, files_per_batch=1, **options)


@pytest.mark.parametrize(
    ("stream", "extract", "redelivered"),
    [
        (attendance_ingest_stream, "tb_frequencia", 40),
        (attendance_risk_stream, "tb_frequencia", 40),
        (transfer_balance_stream, "tb_despesa", 0),
    ],
    ids=["ingest", "risk", "balance"],
)
def test_out_of_order_batches_with_crashes_and_late_files(
    spark, extracts, output, crashes, stream, extract, redelivered
):
    source = generated.fill_random_extracts(extracts, seed=5).write(arriving=extract)
    rows = extracts.rows[extract]
    extracts.deliver(extract, rows[0::3])
    extracts.deliver(extract, rows[1::3])
    crashes.plan(output, 1, "before")
    run_until_crash(stream, spark, source, output)
    assert Store(spark, output).version == 0
    crashes.plan(output, 1, "after")
    run_until_crash(stream, spark, source, output)
    extracts.deliver(extract, rows[2::3] + rows[:redelivered])
    assert_matches_sql(stream(spark, source, output, files_per_batch=1), stream, source)


def test_batched_enrolment_feed_matches_model_after_replay(
    spark, extracts, output, crashes
):
    source = generated.fill_random_extracts(extracts, seed=6).write(
        arriving=CHANGE_FEED
    )
    events = sorted(extracts.rows[CHANGE_FEED], key=itemgetter("seq"))
    extracts.deliver(CHANGE_FEED, events[:250])
    extracts.deliver(CHANGE_FEED, events[200:])
    crashes.plan(output, 1, "after")
    run_until_crash(
        enrolment_feed_stream,
        spark,
        source,
        output,
        centre_limit=generated.CENTRE_LIMIT,
    )
    result = enrolment_feed_stream(
        spark, source, output, centre_limit=generated.CENTRE_LIMIT, files_per_batch=1
    )

    model = ReferenceModel(source, generated.CENTRE_LIMIT)
    store = Store(spark, output)
    assert index_by_key(result, "seq", "resultado") == model.apply_interleaved()
    for name, rows in model.tables.items():
        assert to_multiset(store[name]) == to_multiset(rows.values()), name


@pytest.mark.parametrize("table", ["tb_responsavel", "tb_fatura"])
def test_guarded_ingest_in_key_order_matches_operational_load(
    spark, extracts, output, crashes, table
):
    extract = TABLES[table].stacked_in or table
    source = generated.fill_random_extracts(extracts, seed=12).write(arriving=extract)
    rows = sorted(extracts.rows[extract], key=itemgetter(TABLES[table].key))
    extracts.deliver(extract, rows[:25])
    extracts.deliver(extract, rows[10:] + rows[-5:])
    crashes.plan(output, 1, "after")
    run_until_crash(guarded_ingest_stream, spark, source, output, table=table)
    result = guarded_ingest_stream(
        spark, source, output, table=table, files_per_batch=1
    )
    assert (
        index_by_key(result, "chave", "resultado")
        == compute_load_outcomes(source)[table]
    )


def test_late_duplicate_with_lower_key_replaces_row_and_rewrites_only_its_partition(
    spark, extracts, output
):
    extracts.add("tb_matricula")
    source = extracts.write(arriving="tb_frequencia")
    assert attendance_ingest_stream(spark, source, output).isEmpty()

    for key in (5, 2):
        extracts.add("tb_frequencia", key)
    march_row, late_march_row = extracts.rows["tb_frequencia"]
    april_row = march_row | {
        "pk_frequencia": 6,
        "data_aula": march_row["data_aula"].replace(month=4),
    }
    extracts.deliver("tb_frequencia", [march_row, april_row])
    attendance_ingest_stream(spark, source, output)
    march_folder, april_folder = Store(spark, output).folders("tb_frequencia")

    extracts.deliver("tb_frequencia", [late_march_row], days_old=30)
    result = attendance_ingest_stream(spark, source, output)
    assert index_by_key(result, "pk_frequencia", "resultado") == {
        2: "aceita",
        5: "repetida",
        6: "aceita",
    }
    folders = Store(spark, output).folders("tb_frequencia")
    assert april_folder in folders and march_folder not in folders


def test_stream_with_trigger_interval_runs_until_stopped(spark, extracts, output):
    def wait_for_version(version: int) -> None:
        deadline = time.monotonic() + 300
        while Store(spark, output).version < version:
            assert not future.done() and time.monotonic() < deadline
            time.sleep(0.5)

    extracts.add("tb_repasse", valor_repasse=150)
    source = extracts.write(arriving="tb_despesa")
    session = spark.newSession()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            transfer_balance_stream, session, source, output, interval="1 second"
        )
        try:
            for version in (1, 2):
                extracts.add("tb_gasto", valor=100)
                extracts.deliver("tb_despesa", extracts.rows["tb_despesa"][-1:])
                wait_for_version(version)
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
    assert to_multiset(future.result()) == to_multiset([(1, 2, 200, -50, True)])


def test_micro_batches_enable_aqe_for_skew_handling(spark, extracts, output):
    extracts.add("tb_frequencia")
    aqe_settings = []

    def record_aqe_setting(batch_df) -> None:
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    stream_df = stream_extract(spark, extracts.write(), "tb_frequencia")
    run_stream_to_store(
        stream_df, lambda: None, output, "any", record_aqe_setting, interval=None
    )
    assert set(aqe_settings) == {"true"}


@pytest.mark.parametrize("cuts", [(), (1,), (2, 3)])
def test_waitlist_promotion_enrolment_key_is_independent_of_batch_boundaries(
    spark, extracts, output, cuts
):
    extracts.add("tb_turma", capacidade_max=1)
    extracts.add("tb_turma", id_unidade=2)
    extracts.add("tb_matricula", fk_aluno=extracts.add("tb_aluno"))
    extracts.add("tb_lista_espera", fk_aluno=extracts.add("tb_aluno"))
    extracts.feed(
        "encerrar", fk_matricula=1, situacao="cancelada", data_informada=RUN_DATE
    )
    for student_id, class_id, status in [
        (2, 1, "concluida"),
        (2, 2, "ativa"),
        (1, 2, "ativa"),
    ]:
        extracts.feed(
            "matricular",
            fk_aluno=student_id,
            fk_turma=class_id,
            situacao=status,
            data_informada=RUN_DATE,
        )
    source = extracts.write(arriving=CHANGE_FEED)
    for start, end in pairwise([0, *cuts, 4]):
        extracts.deliver(CHANGE_FEED, extracts.rows[CHANGE_FEED][start:end])

    outcomes = index_by_key(
        enrolment_feed_stream(spark, source, output, files_per_batch=1),
        "seq",
        "resultado",
    )
    model = ReferenceModel(source)
    assert (
        outcomes
        == model.apply_interleaved()
        == {1: "matriculado", 2: "repetida", 3: "ja_ativa", 4: "aceita"}
    )
    assert all(
        to_multiset(Store(spark, output)[name]) == to_multiset(rows.values())
        for name, rows in model.tables.items()
    )


def test_enrolment_closure_rewrites_only_affected_file(spark, extracts, output):
    extracts.add("tb_turma")
    for _ in range(8):
        extracts.add("tb_matricula", fk_aluno=extracts.add("tb_aluno"))
    extracts.add("tb_lista_espera", status_espera="chamado")
    source = extracts.write(arriving=CHANGE_FEED)
    enrolment_feed_stream(spark, source, output)
    before = Store(spark, output)
    before.replace(
        "tb_matricula", before["tb_matricula"].repartitionByRange(4, "pk_matricula")
    )
    before.publish()

    extracts.feed("encerrar", fk_matricula=3, situacao="concluida")
    extracts.deliver(CHANGE_FEED, extracts.rows[CHANGE_FEED])
    enrolment_feed_stream(spark, source, output)
    after = Store(spark, output)
    statuses = index_by_key(after["tb_matricula"], "pk_matricula", "situacao_matricula")
    assert statuses == dict.fromkeys(range(1, 9), "ativa") | {3: "concluida"}
    assert (
        len(
            set(before["tb_matricula"].inputFiles())
            & set(after["tb_matricula"].inputFiles())
        )
        == 3
    )
    assert all(
        after.folders(name) == before.folders(name)
        for name in ("tb_aluno", "tb_lista_espera")
    )


def test_replacing_duplicate_preserves_other_files_in_partition(
    spark, extracts, output
):
    extracts.add("tb_matricula")
    source = extracts.write(arriving="tb_frequencia")
    for key, day in [(4, 3), (5, 10), (2, 10)]:
        extracts.add("tb_frequencia", key, data_aula=date(2025, 3, day))
        extracts.deliver("tb_frequencia", extracts.rows["tb_frequencia"][-1:])
    result = attendance_ingest_stream(spark, source, output, files_per_batch=1)
    assert index_by_key(result, "pk_frequencia", "resultado") == {
        2: "aceita",
        4: "aceita",
        5: "repetida",
    }
    assert set(Store(spark, output, 1).folders("tb_frequencia")) < set(
        Store(spark, output).folders("tb_frequencia")
    )


@pytest.mark.parametrize(
    ("stream", "extract", "column"),
    [
        (attendance_risk_stream, "tb_frequencia", "presente"),
        (transfer_balance_stream, "tb_despesa", "origem"),
        (enrolment_feed_stream, CHANGE_FEED, "operacao"),
    ],
)
def test_stream_fails_on_file_with_missing_column(
    spark, extracts, output, stream, extract, column
):
    source = extracts.write(arriving=extract)
    extracts.deliver(extract, [])
    extracts.deliver(extract, [], without=[column])
    with pytest.raises(StreamingQueryException, match=f"{column} is missing"):
        stream(spark, source, output)
    assert Store(spark, output).version == 0


@pytest.mark.parametrize(
    ("table", "rows", "last_outcomes"),
    [
        (
            "tb_aluno",
            [{"data_nascimento": birth_date_for_age(age)} for age in (8, 15, 7)],
            ["carregada", "idade", "idade"],
        ),
        (
            "tb_matricula",
            [{}, {"data_matricula": RUN_DATE}, {"fk_aluno": 2}, {"fk_aluno": 9}],
            ["carregada", "ja_ativa", "turma_cheia", "orfa"],
        ),
        (
            "tb_lista_espera",
            [{"fk_turma": i + 1} for i in range(QUEUE_LIMIT + 1)],
            ["carregada", "fila_cheia"],
        ),
    ],
    ids=["students", "enrolments", "waitlist"],
)
def test_guarded_ingest_enforces_insert_rules_after_restart(
    spark, extracts, output, crashes, table, rows, last_outcomes
):
    for parent_table in ["tb_aluno"] * 2 + ["tb_turma"] * (QUEUE_LIMIT + 1):
        extracts.add(parent_table)
    extracts.rows["tb_turma"][0].update(capacidade_max=1)
    keys = [extracts.add(table, **overrides) for overrides in rows]
    source = extracts.write(arriving=table)
    extracts.deliver(table, extracts.rows[table][:1])
    extracts.deliver(table, extracts.rows[table])
    crashes.plan(output, 1, "after")
    run_until_crash(guarded_ingest_stream, spark, source, output, table=table)
    outcomes = index_by_key(
        guarded_ingest_stream(spark, source, output, table=table), "chave", "resultado"
    )
    assert [outcomes[key] for key in keys[-len(last_outcomes) :]] == last_outcomes
