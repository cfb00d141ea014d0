"""Tests that order-dependent jobs match a reference model that applies writes sequentially."""

from collections import Counter

import pytest
from ciranda.plans.students import apply_student_updates, student_intake
from ciranda.sources.store import Store
from ciranda.streaming.enrolment import enrolment_feed_stream
from tests.support import generated
from tests.support.comparing import to_multiset, index_by_key, values
from tests.support.extracts import ExtractsBuilder
from tests.support.models import ReferenceModel

pytestmark = [pytest.mark.side_by_side, pytest.mark.parametrize("seed", [None, 1, 2])]

ENROLMENT_TABLES = ("tb_matricula", "tb_lista_espera", "tb_aluno")


def build_reference_model(
    sample: str, extracts: ExtractsBuilder, seed: int | None
) -> ReferenceModel:
    """Build the model from random extracts with low limits, or from the sample extracts if `seed` is None."""
    if seed is None:
        return ReferenceModel(sample)
    return ReferenceModel(
        generated.fill_random_extracts(extracts, seed).write(),
        generated.CENTRE_LIMIT,
        generated.QUEUE_LIMIT,
    )


def assert_same_tables(store: Store, model: ReferenceModel, *table_names: str) -> None:
    for name in table_names:
        assert to_multiset(store[name]) == to_multiset(
            model.tables[name].values()
        ), name


def test_interleaved_requests_and_closures_match_model(
    spark, sample, extracts, seed, output
):
    model = build_reference_model(sample, extracts, seed)
    result = enrolment_feed_stream(
        spark, model.source, output, centre_limit=model.centre_limit
    )
    assert index_by_key(result, "seq", "resultado") == model.apply_interleaved()
    assert_same_tables(Store(spark, output), model, *ENROLMENT_TABLES)


def test_student_intake_matches_model(spark, sample, extracts, seed, output):
    model = build_reference_model(sample, extracts, seed)
    result = student_intake(spark, model.source, output)
    assert index_by_key(result, "seq", "resultado", "pk_aluno") == model.apply(
        "inserir_aluno"
    )
    assert_same_tables(Store(spark, output), model, "tb_aluno")


def test_student_updates_match_model(spark, sample, extracts, seed, output):
    model = build_reference_model(sample, extracts, seed)
    result = apply_student_updates(spark, model.source, output)
    outcome_counts = Counter(
        model.apply("alterar_situacao", "alterar_nascimento").values()
    )
    assert to_multiset(result) == to_multiset(
        (
            key,
            row["situacao_aluno"],
            row["data_nascimento"],
            outcome_counts[key, True],
            outcome_counts[key, False],
        )
        for key, row in model.students.items()
    )
    assert_same_tables(Store(spark, output), model, "tb_aluno")
