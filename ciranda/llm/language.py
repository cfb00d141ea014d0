"""Span-level language identification for mixed-language text.

A word is a run of letters in one script. The script limits the candidates to the languages that use it, and a
naive Bayes model scores each candidate on the word's character n-grams. The Viterbi algorithm then finds the
highest-scoring sequence of labels for a text's words, with a penalty for each language switch.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from ciranda.llm.arrays import (
    split_by_size,
    apply_in_batches,
    lengths_to_offsets,
    find_run_starts,
)
from ciranda.llm.corpus import text_or_empty, unpack_row, pack_row

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

# Unicode blocks for each script. Letters outside these ranges are grouped into a single "other" script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_MARK = len(SCRIPT_RANGES) + 2
_NGRAM_ORDERS = 4
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_FEATURES = _BUCKETS + _MARK
# A language is a candidate for a script if at least this fraction of its words use that script.
_MIN_SCRIPT_SHARE = 0.01
# Interpolation weight of the background n-gram distribution, which is pooled over all languages.
_SMOOTHING = 0.01
_EXCLUDED_SCORE = -1e4
_BATCH_BYTES = 1 << 17
_LANE_WORDS = 128
_RESULT_FIELDS = dict(
    lang_spans="array<struct<start: long, end: long, lang: string>>",
    lang_pred="string",
    score="double",
)


class LanguageModel(NamedTuple):
    """Language labels, n-gram log-probabilities (one row per language), and candidate masks (one row per script)."""

    languages: list[str]
    log_probabilities: np.ndarray
    candidates: np.ndarray


class _WordSpans(NamedTuple):
    """Each word's text index, start and end character offsets within that text, and script id."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    script: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram and script counts of every text with a non-null ``lang``.

    Counts are pre-aggregated per task before the shuffle. The model uses 1 MB per language, regardless of corpus size.
    """
    script_table = _build_script_table()

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language: dict[str, np.ndarray] = {}
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                counts = counts_by_language.setdefault(
                    language, np.zeros(_FEATURES, np.int64)
                )
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for start, end in split_by_size(
                    pc.binary_length(texts).to_numpy(), _BATCH_BYTES
                ):
                    words, ngrams, _ = _extract_ngrams(texts[start:end], script_table)
                    np.add.at(counts, ngrams.ravel(), 1)
                    np.add.at(counts, _BUCKETS + words.script, 1)
        for language, counts in counts_by_language.items():
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(seen)),
                    "feature": seen,
                    "n": counts[seen],
                }
            )

    partial_counts = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(count_features, "lang string, feature long, n long")
    )
    table = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(table["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _FEATURES))
    language_idx = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[language_idx, table["feature"].to_numpy()] = table["n"].to_numpy()

    ngram_freq, script_freq = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.split(counts, [_BUCKETS], axis=1)
    )
    background = (ngram_freq.sum(axis=0) + 1 / _BUCKETS) / (len(languages) + 1)
    log_probabilities = np.log(
        (1 - _SMOOTHING) * ngram_freq + _SMOOTHING * background
    ).astype(np.float32)
    return LanguageModel(
        languages, log_probabilities, script_freq.T >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add or replace ``lang_spans``, ``lang_pred`` and ``score``, using the full ``text`` and no other column.

    Each span has a ``lang`` and covers ``[start, end)`` in code points. ``lang_pred`` is the language whose spans
    contain the most letters, with ties broken in code point order. ``score`` is that language's fraction of the
    letters, multiplied by the probability that those words are in that language. Words in a script that no language
    uses contribute no evidence. A null text, a text without letters, or a model without languages yields ``und``,
    score 0 and no spans. Rows are classified independently, without a shuffle; other columns pass through.
    """
    script_table = _build_script_table()

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _predict_languages(texts, model, script_table, switch_penalty)

    schema = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _RESULT_FIELDS.items())}>"
    if model.languages:
        result = apply_in_batches(
            text_or_empty(),
            predict_batches,
            schema,
            (8 << 20) // max(len(model.languages), 4),
        )
    else:
        result = struct(array(), lit(UNDETERMINED), lit(0.0)).cast(schema)
    labelled = docs.select(pack_row(docs), result.alias("found"))
    return unpack_row(labelled, **{name: col("found")[name] for name in _RESULT_FIELDS})


@cache
def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id, with special ids for combining marks and non-letters."""
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(sys.maxunicode + 1)
        ]
    )
    table = np.full(len(categories), _OTHER_SCRIPT, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    table[categories != "L"] = _NO_LETTER
    table[categories == "M"] = _MARK
    return table


def _extract_ngrams(
    texts: pa.Array, script_table: np.ndarray
) -> tuple[_WordSpans, np.ndarray, np.ndarray]:
    """Return word spans, character n-gram hash buckets (one row per order), and each word's column offset.

    Words are lowercased, and each is followed by one boundary symbol, which n-grams include but do not cross.
    """
    joined = "\n".join(["", *pc.utf8_lower(texts).to_pylist(), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    scripts = script_table.take(code_points)
    if (is_mark := scripts == _MARK).any():
        scripts = scripts[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(scripts))))
        ]
    run_starts = find_run_starts(scripts)
    word_runs = np.flatnonzero(scripts[run_starts] != _NO_LETTER)
    start = run_starts[word_runs]
    end = run_starts[word_runs + 1]
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
    text_idx = np.searchsorted(offsets, start, side="right") - 1
    words = _WordSpans(
        text_idx,
        start - offsets[text_idx],
        end - offsets[text_idx],
        scripts[start].astype(np.int64),
    )

    symbols = np.insert(code_points[scripts != _NO_LETTER], np.cumsum(end - start), 0)
    ngrams = np.empty((_NGRAM_ORDERS, len(symbols)), np.intp)
    context = np.zeros(len(symbols), np.uint32)
    for order in range(_NGRAM_ORDERS):
        hashes = (context + symbols + np.uint32(order << 24)) * np.uint32(0x9E3779B1)
        ngrams[order] = hashes >> 32 - _BUCKET_BITS
        context[1:] = ((hashes ^ hashes >> 15) * (symbols != 0))[:-1]
    return words, ngrams, lengths_to_offsets(end - start + 1)[:-1]


def _score_words(
    texts: pa.Array, model: LanguageModel, script_table: np.ndarray
) -> tuple[_WordSpans, np.ndarray]:
    """Return word spans and their log-likelihoods (one row per language), averaged over the n-gram orders."""
    word_batches, score_batches = [], []
    for start, end in split_by_size(pc.binary_length(texts).to_numpy(), _BATCH_BYTES):
        words, ngrams, offsets = _extract_ngrams(texts[start:end], script_table)
        word_batches.append(words._replace(text=words.text + start))
        score_batches.append(
            [
                np.add.reduceat(row.take(ngrams).sum(axis=0), offsets)
                for row in model.log_probabilities
            ]
        )
    words = _WordSpans(*map(np.concatenate, zip(*word_batches, strict=True)))
    scores = np.where(
        model.candidates.T.take(words.script, axis=1),
        np.hstack(score_batches) / _NGRAM_ORDERS,
        -np.inf,
    )
    scores[:, ~model.candidates.any(axis=1)[words.script]] = 0
    return words, np.maximum(scores - scores.max(axis=0), _EXCLUDED_SCORE)


def _predict_languages(
    texts: pa.Array,
    model: LanguageModel,
    script_table: np.ndarray,
    switch_penalty: float,
) -> pa.Array:
    words, scores = _score_words(texts, model, script_table)
    path = viterbi(scores, words.text, switch_penalty)
    n_languages = len(model.languages)
    names = pa.array([*model.languages, UNDETERMINED])

    labels = words.text * n_languages + path
    letter_counts = np.bincount(
        labels, words.end - words.start, len(texts) * n_languages
    ).reshape(-1, n_languages)
    top_lang = letter_counts.argmax(axis=1)
    totals = letter_counts.sum(axis=1)
    is_top_lang = path == top_lang[words.text]
    log_likelihoods = np.array(
        [np.bincount(words.text, row * is_top_lang, len(texts)) for row in scores]
    )
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
    score = (
        letter_counts.max(axis=1)
        / np.maximum(totals, 1)
        * odds[top_lang, np.arange(len(texts))]
        / odds.sum(axis=0)
    )

    first_words = find_run_starts(labels)
    last_words = first_words + np.diff(first_words, append=len(labels)) - 1
    spans = pa.StructArray.from_arrays(
        [
            words.start[first_words],
            words.end[last_words],
            names.take(path[first_words]),
        ],
        ["start", "end", "lang"],
    )
    spans_by_text = pa.ListArray.from_arrays(
        np.searchsorted(words.text[first_words], np.arange(len(texts) + 1)), spans
    )
    predicted = names.take(np.where(totals > 0, top_lang, n_languages))
    return pa.StructArray.from_arrays(
        [spans_by_text, predicted, score], list(_RESULT_FIELDS)
    )


def viterbi(
    scores: np.ndarray, text_idx: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the best state sequence, given one row of ``scores`` per state and each word's text index."""
    if not len(text_idx):
        return text_idx
    # There is no switch penalty at the start of a text, so all texts can be decoded as one sequence.
    switch_scores = np.where(
        np.diff(text_idx, prepend=-1) == 0, -switch_penalty, 0
    ).astype(scores.dtype)

    def forward(
        prev_scores: np.ndarray, word_scores: np.ndarray, switch_score: np.ndarray
    ) -> np.ndarray:
        totals = np.maximum(prev_scores, switch_score) + word_scores
        return totals - totals.max(axis=0)

    path_scores = _scan(
        forward, np.zeros(len(scores), scores.dtype), scores, switch_scores
    )
    keep_state = path_scores > np.append(switch_scores[1:], 0)

    def backward(
        next_state: np.ndarray, word_keep_state: np.ndarray, best_state: np.ndarray
    ) -> np.ndarray:
        return np.where(
            word_keep_state[next_state[0], np.arange(len(best_state))],
            next_state,
            best_state,
        )

    return _scan(
        backward,
        np.zeros(1, np.intp),
        keep_state[:, ::-1],
        path_scores.argmax(axis=0)[::-1],
    )[0, ::-1]


def _scan(
    step: Callable[..., np.ndarray], initial: np.ndarray, *inputs: np.ndarray
) -> np.ndarray:
    """Return every state of ``state = step(state, *inputs[..., t])``, using a vectorized scan over the last axis.

    To avoid a Python call per word, the sequence is split into lanes that run together from a speculative start
    state. A lane is recomputed until its start state matches the previous lane's final state, so the result is
    exact. Paths converge quickly, so two passes are usually enough.
    """
    n_steps = inputs[0].shape[-1]
    n_lanes = -(-n_steps // _LANE_WORDS)
    positions = (
        np.minimum(np.arange(n_lanes * _LANE_WORDS), n_steps - 1).reshape(n_lanes, -1).T
    )
    states = np.empty((len(initial), _LANE_WORDS, n_lanes), initial.dtype)
    start_states, stale_lanes = np.repeat(initial[:, None], n_lanes, axis=1), np.arange(
        n_lanes
    )
    while len(stale_lanes):
        lane_inputs = [
            values.take(positions[:, stale_lanes], axis=-1) for values in inputs
        ]
        lane_states = [start_states[:, stale_lanes]]
        for t in range(_LANE_WORDS):
            lane_states.append(
                step(lane_states[-1], *(values[..., t, :] for values in lane_inputs))
            )
        states[..., stale_lanes] = np.stack(lane_states[1:], axis=1)
        stale_lanes = (
            np.flatnonzero((start_states[:, 1:] != states[:, -1, :-1]).any(axis=0)) + 1
        )
        start_states[:, 1:] = states[:, -1, :-1]
    return states.transpose(0, 2, 1).reshape(len(initial), -1)[:, :n_steps]
