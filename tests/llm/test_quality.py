import zlib

import numpy as np
import pytest

from ciranda.llm.jobs import quality_scores
from ciranda.llm.quality import (
    fit_positive_unlabelled,
    quality_score,
    train_quality_model,
)
from tests.llm.rows import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
)


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_learns_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(1)
    is_positive = rng.random(4000) < prior
    unlabelled = rng.normal(size=(4000, 3)) + np.outer(~is_positive, [4, 3, 0])
    model = fit_positive_unlabelled(rng.normal(size=(2000, 3)), unlabelled)
    assert model.prior == pytest.approx(prior, abs=0.03)
    assert np.mean((unlabelled @ model.weights + model.bias > 0) == is_positive) > 0.97


@pytest.mark.side_by_side
def test_model_from_bounded_sample_rejects_low_quality_and_scores_edge_cases(
    cluster_like,
):
    # Simulate low-quality text by inserting symbols between words.
    corpus = [
        (
            1000 + i,
            (
                generate_text(i, 100)
                if i % 4
                else generate_text(i, 100).replace(" ", "$$$ ")
            ),
        )
        for i in range(800)
    ]
    docs = make_documents_df(cluster_like, corpus + make_edge_case_rows())
    model = train_quality_model(
        docs,
        docs.filter("doc_id > 1000 AND doc_id % 4 = 1 OR doc_id IS NULL"),
        sample_rows=150,
    )
    results = docs.select(
        "doc_id", "text", quality_score(model).alias("score")
    ).collect()
    assert len(results) == len(corpus + make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in results
    )
    assert all(row.score == 0 for row in results if not (row.text or "").strip())
    scores = {row.doc_id: row.score for row in results}
    assert (
        all((scores[doc_id] >= 0.7) == bool(doc_id % 4) for doc_id, _ in corpus)
        and scores[100] >= 0.7
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("trusted", ["false", "doc_id = 1", "doc_id % 3 = 0"])
def test_retains_all_documents_in_clean_corpus(spark, trusted):
    docs = make_documents_df(
        spark,
        [(i, generate_text(i, 5 + i).capitalize() + f" {i}.") for i in range(200)],
    )
    model = train_quality_model(docs, docs.filter(trusted))
    assert docs.filter(quality_score(model) >= 0.7).count() == 200


@pytest.mark.side_by_side
def test_empty_input_returns_no_scores(spark):
    docs = make_documents_df(spark, [])
    assert docs.select(quality_score(train_quality_model(docs, docs))).collect() == []


@pytest.mark.side_by_side
def test_held_out_predictions_meet_minimum_recall(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    by_id = {row.doc_id: row for row in quality_scores(spark, source_dir).collect()}
    assert len(by_id) == len(read_rows(source_dir))
    for doc_id, row in by_id.items():
        assert row.held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and row.predicted == (row.score >= 0.7)
    for quality, min_recall in ((0, 0.95), (1, 0.99)):
        class_rows = [
            by_id[label["doc_id"]]
            for label in read_rows(source_dir, "labels")
            if label["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            >= min_recall
        )
