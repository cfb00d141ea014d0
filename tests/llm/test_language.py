import zlib

import numpy as np
import pytest

from ciranda.llm.jobs import language_labels
from ciranda.llm.language import identify_languages, train_language_model, viterbi
from tests.llm.rows import (
    make_documents_df,
    make_documents_table,
    preserves_extra_columns,
    make_edge_case_rows,
    generate_text,
    read_rows,
    write_tables,
)

# Synthetic languages: two share a script and some letters.
ALPHABETS = {"aa": "aeioustnrl", "bb": "aeiokmpzvw", "cc": "абвгдежзик"}


def compute_best_score(scores: np.ndarray, penalty: float) -> float:
    totals = np.zeros(len(scores))
    for word_scores in scores.T:
        totals = np.maximum(totals, totals.max() - penalty) + word_scores
    return totals.max()


@pytest.mark.parametrize("penalty", [0.0, 2.0, 40.0])
def test_viterbi_finds_best_path_for_each_text(penalty):
    text_ids = np.repeat(np.arange(6), [1, 127, 128, 2, 1500, 300])
    scores = np.random.default_rng(3).normal(size=(4, len(text_ids)))
    path = viterbi(scores, text_ids, penalty)
    for indices in (np.flatnonzero(text_ids == text_id) for text_id in range(6)):
        total = scores[path[indices], indices].sum() - penalty * np.count_nonzero(
            np.diff(path[indices])
        )
        assert total == pytest.approx(compute_best_score(scores[:, indices], penalty))


@pytest.mark.side_by_side
def test_identifies_language_spans_in_mixed_text_and_edge_cases(spark):
    training_rows = [
        (seed, generate_text(seed, 300, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(20)
    ]
    model = train_language_model(
        make_documents_df(
            spark,
            [*training_rows, (1, None, "dd"), (2, "123", "ee"), (3, "unlabelled")],
        )
    )
    assert model.languages == ["aa", "bb", "cc"]

    parts = [
        "😀 slurs " + generate_text(50, 30) + " turns",
        "pump " + generate_text(51, 90, ALPHABETS["bb"]) + " zoom",
        "да",
    ]
    mixed_text = ". ".join(parts)
    noisy_text = f"{generate_text(52, 20)} pa {generate_text(53, 20)}"
    rows = [
        *make_edge_case_rows(),
        (200, mixed_text),
        (201, noisy_text),
        (202, "12 + 3 = 😀"),
        (203, "ไทย"),
    ]
    results = identify_languages(make_documents_df(spark, rows), model).collect()
    assert len(results) == len(rows) and preserves_extra_columns(results)
    for row in results:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (
            row.lang_pred in (ALPHABETS if has_letter else ["und"])
            and bool(row.lang_spans) == has_letter
        )
        assert 0 <= row.score <= has_letter

    by_id = {row.doc_id: row for row in results}
    spans = [
        (mixed_text[span.start : span.end], span.lang) for span in by_id[200].lang_spans
    ]
    assert spans == [(parts[0][2:], "aa"), (parts[1], "bb"), (parts[2], "cc")]
    assert by_id[200].lang_pred == "bb" and 0.6 < by_id[200].score < 0.85
    assert (
        [span.lang for span in by_id[201].lang_spans]
        == [span.lang for span in by_id[100].lang_spans]
        == ["aa"]
    )
    assert (by_id[203].lang_pred, by_id[203].score) == ("aa", pytest.approx(1 / 3))
    assert (
        identify_languages(make_documents_df(spark, [(1, None)]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


@pytest.mark.side_by_side
def test_language_is_undetermined_without_training_data(spark):
    row = identify_languages(
        make_documents_df(spark, [(1, "words")]),
        train_language_model(make_documents_df(spark, [])),
    ).first()
    assert (row.lang_pred, row.score, row.lang_spans) == ("und", 0.0, [])


@pytest.mark.side_by_side
def test_held_out_predictions_are_accurate_with_masked_labels(spark, sample, output):
    docs = read_rows(sample)
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in docs
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    masked_rows = [
        (
            row["doc_id"],
            row["text"],
            "wrong" if row["doc_id"] in true_labels else row["lang"],
        )
        for row in docs
    ]
    results = language_labels(
        spark, write_tables(output, documents=make_documents_table(masked_rows))
    ).collect()
    predicted = {row.doc_id: row.lang_pred for row in results if row.held_out}
    assert len(results) == len(docs) and predicted.keys() == true_labels.keys()
    assert (
        np.mean([predicted[doc_id] == lang for doc_id, lang in true_labels.items()])
        >= 0.99
    )
