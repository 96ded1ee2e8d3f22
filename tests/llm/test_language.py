import math
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from marketstar.llm import language, queries
from marketstar.llm.columns import in_fold
from marketstar.llm.language import (
    fit_language_model,
    filter_by_language_score,
    predict_language,
)
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import rows

# Synthetic languages; those in the same family differ by two syllables.
SYLLABLES = {
    "da": "ba ke di lo mu ra se ti no vu pa ge",
    "nb": "ba ke di lo mu ra se ti no vu øy kj",
    "sv": "ba ke di lo mu ra se ti no vu åh xä",
    "ru": "да ко ми ну ре ты за бы",
    "own": "zo qi wu fy xe ju",
}


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (100 * i + n, generate_text(n, 40, syllables), lang)
        for i, (lang, syllables) in enumerate(SYLLABLES.items())
        for n in range(30)
    ]
    return fit_language_model(
        documents(spark, [*training_rows, (998, "123", "xx"), (999, "unlabelled")])
    )


def reference_features(text: str) -> dict[int, float]:
    """Map each hashed character n-gram (n = 1 to 4) to the square root of its relative frequency."""

    def normalize_char(char: str) -> str:
        if ord(char) > 0xFFFF:
            return char
        return char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "

    normalized = f" {' '.join(''.join(map(normalize_char, text)).split())} "
    counts = Counter()
    for start in range(len(normalized)):
        ngram_hash = 0
        for char in normalized[start : start + 4]:
            ngram_hash = (ngram_hash + ord(char)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 17] += 1
    total = counts.total()
    return {feature: math.sqrt(count / total) for feature, count in counts.items()}


def reference_prediction(model, text: str | None) -> tuple[str, float]:
    """Predict the family, then the language by one-vs-one voting, evaluating one SVM at a time."""
    if not any(char.isalpha() for char in text or ""):
        return "und", 0.0
    features = reference_features(text)

    def margin(weights) -> float:
        return sum(
            value * float(weights[feature]) for feature, value in features.items()
        )

    *_, (second_score, _), (best_score, best_index) = sorted(
        (margin(w), n) for n, w in enumerate(model.weights.T)
    )
    family = model.families[best_index]
    pairwise_margins = {name: [] for name in family.languages}
    for (lang_a, lang_b), weights in zip(
        combinations(family.languages, 2), family.weights.T
    ):
        pairwise_margins[lang_a].append(margin(weights))
        pairwise_margins[lang_b].append(-margin(weights))
    best_lang = max(
        pairwise_margins,
        key=lambda name: (
            sum(m > 0 for m in pairwise_margins[name]),
            sum(pairwise_margins[name]),
        ),
    )
    return best_lang, math.tanh(
        2 * max(min([(best_score - second_score) / 2, *pairwise_margins[best_lang]]), 0)
    )


def test_query_predictions_match_reference(spark, small_data_dir):
    sample_df = queries.read(spark, small_data_dir)
    fitted_model = fit_language_model(sample_df.where(~in_fold(0)))
    expected = [
        reference_prediction(fitted_model, text)
        for _, text in rows(sample_df, "doc_id", "text")
    ]
    actual = rows(
        queries.document_languages(spark, small_data_dir),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [prediction for _, prediction, _ in actual] == [
        prediction for prediction, _ in expected
    ]
    assert [row[2] for row in actual] == pytest.approx(
        [score for _, score in expected], abs=1e-4
    )


def test_one_vs_one_voting_in_three_language_family_matches_reference(model):
    mixed_texts = [
        generate_text(n, 3, " ".join(list(SYLLABLES.values())[:3])) for n in range(60)
    ]
    for text in [*mixed_texts, "É", "a\u0301 😀 İ", "12 !"]:
        expected_lang, expected_score = reference_prediction(model, text)
        assert model.predict(text) == (
            expected_lang,
            pytest.approx(expected_score, abs=1e-4),
        )


def test_coordinate_descent_converges_to_gradient_descent_solution(monkeypatch):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((40, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.sign(points[:, 0] + 0.3 * rng.standard_normal(40))
    expected_weights = np.zeros(6)
    for _ in range(5000):
        hinge_loss = np.maximum(1 - labels * (points @ expected_weights), 0)
        expected_weights -= 0.005 * (
            expected_weights - 2 * language._SVM_COST * (labels * hinge_loss) @ points
        )
    monkeypatch.setattr(language, "_EPOCHS", 300)
    examples = [(np.arange(6), point.astype(np.float32)) for point in points]
    fitted_weights = language._run_dual_coordinate_descent(
        examples, labels[:, None], seed=0
    )
    np.testing.assert_allclose(fitted_weights[:6, 0], expected_weights, atol=1e-4)


def test_held_out_accuracy_is_at_least_99_percent(spark, data_dir):
    predictions_df = queries.document_languages(spark, data_dir).where("held_out")
    label_pairs = rows(
        predictions_df.join(queries.read(spark, data_dir), "doc_id"),
        "lang",
        "lang_pred",
    )
    assert len(label_pairs) > 100
    assert sum(label == prediction for label, prediction in label_pairs) >= 0.99 * len(
        label_pairs
    )


def test_distinguishes_languages_within_a_family(model):
    assert [family.languages for family in model.families] == [
        ("da", "nb", "sv"),
        ("own",),
        ("ru",),
    ]
    for lang, syllables in SYLLABLES.items():
        assert {
            model.predict(generate_text(n, 20, syllables))[0] for n in range(50, 70)
        } == {lang}


def test_prediction_uses_full_text(model):
    text = (
        generate_text(1, 50_000, SYLLABLES["own"])
        + " "
        + generate_text(2, 200_000, SYLLABLES["ru"])
    )
    assert model.predict(text)[0] == "ru"


def test_edge_case_rows_are_classified_or_marked_undetermined(spark, model):
    input_df = documents(spark, [*edge_case_rows(), (1, "12 ½ _ !")])
    predictions_df = input_df.select(
        "doc_id", "text", predict_language(model).alias("p")
    )
    for _, text, lang, score in rows(predictions_df.select("doc_id", "text", "p.*")):
        has_letter = any(map(str.isalpha, text or ""))
        assert (lang, score > 0) == (("da", True) if has_letter else ("und", False))
        assert score <= 1
    filtered_df = filter_by_language_score(input_df, model)
    assert filtered_df.columns == input_df.columns
    assert rows(filtered_df, "doc_id") == [
        (None,),
        (903,),
        (904,),
        (904,),
        (905,),
        (905,),
    ]


def test_fits_single_language_with_bounded_sample(spark):
    model = fit_language_model(
        documents(spark, [(None, "ab", "en"), *edge_case_rows()]), sample_rows=4
    )
    assert model.predict("anything") == ("en", 1.0)


def test_model_without_labels_drops_only_texts_without_letters(spark):
    model = fit_language_model(documents(spark, []))
    assert model.predict("text") == ("und", 0.0)
    assert rows(
        filter_by_language_score(documents(spark, [(1, "a"), (2, "1")]), model),
        "doc_id",
    ) == [(1,)]
    assert documents(spark, []).select(predict_language(model)).collect() == []


def test_language_count_is_limited_only_by_sample_rows(spark):
    training_df = documents(
        spark, [(n, chr(0x4E00 + n // 3) * 5, str(n // 3)) for n in range(1800)]
    )
    model = fit_language_model(training_df)
    assert (
        sum(model.predict(chr(0x4E00 + n) * 9)[0] == str(n) for n in range(600)) == 600
    )
    with pytest.raises(ValueError, match="raise sample_rows"):
        fit_language_model(training_df, sample_rows=599)
