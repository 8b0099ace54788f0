"""Test language identification: held-out accuracy, calibration, sparsity and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from cartwheel.llm import language_id, queries
from cartwheel.llm.language_id import fit_language_model, identify_languages
from cartwheel.llm.language_model import Ftrl, fit_temperature, log_softmax
from tests.llm.corpus import documents
from tests.support import get_executed_plan, collect_sorted_rows

# Three synthetic languages that share some syllables.
SYLLABLES = {"aa": "ka lo mi te su", "bb": "ka lo zür ach ßen", "cc": "mi te ño 語 ra"}


def generate_sentence(rng: random.Random, language: str, num_words: int) -> str:
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    languages = ["aa"] * 400 + ["bb"] * 60 + ["cc"] * 30
    rows = [
        (n, generate_sentence(rng, language, 12), language)
        for n, language in enumerate(languages)
    ]
    invalid_rows = [
        (None, None, "dd"),
        (-1, "", "dd"),
        (-2, "12 34", "dd"),
        (-3, "kalo", None),
    ]
    return documents(spark, rows + rows[:5] + invalid_rows)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, examples_per_language=50)


def test_classifies_unseen_documents_using_full_text(spark, model):
    rng = random.Random(2)
    rows = [
        (n, generate_sentence(rng, language, 10), language)
        for n, language in enumerate([*SYLLABLES] * 30)
    ]
    rows.append(
        (
            99,
            generate_sentence(rng, "aa", 2_000) + generate_sentence(rng, "cc", 60_000),
            "cc",
        )
    )
    result_df = identify_languages(documents(spark, rows), model)
    assert model.languages == ["aa", "bb", "cc"]
    assert "Exchange" not in get_executed_plan(result_df)
    assert dict(collect_sorted_rows(result_df.drop("score"))) == {
        n: language for n, _, language in rows
    }


def test_scores_every_row_and_marks_texts_without_letters_undetermined(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 _ ½ 🎁"),
        (None, "ßenach"),
        (4, "語"),
        (4, "語"),
    ]
    predictions = collect_sorted_rows(identify_languages(documents(spark, rows), model))
    assert predictions[:3] == [(n, "und", 0.0) for n in (1, 2, 3)]
    assert [prediction[:2] for prediction in predictions[3:]] == [
        (4, "cc"),
        (4, "cc"),
        (None, "bb"),
    ]
    assert all(1 / 3 < score <= 1 for *_, score in predictions[3:])


def test_sample_size_is_capped_per_language(labelled):
    filtered_df = labelled.filter(col("lang").isin("aa", "cc"))
    sample_df = language_id._sample_per_language(filtered_df, {"aa": 400, "cc": 30}, 50)
    assert collect_sorted_rows(sample_df.groupBy("label").count()) == [(0, 50), (1, 30)]


def test_model_fitted_without_labels_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    model = fit_language_model(empty_df)
    assert collect_sorted_rows(identify_languages(empty_df, model)) == []
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "kalo")]), model)
    ) == [(1, "und", 0.0)]


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).filter(
        "held_out AND lang_pred <> 'und'"
    )
    eval_df = predictions_df.join(queries.read_corpus(spark, data_dir), "doc_id")
    is_correct = (col("lang_pred") == col("lang")).cast("int")
    count, accuracy, confidence = eval_df.agg(
        F.count("*"), avg(is_correct), avg("score")
    ).first()
    assert 200 < count < 300
    assert accuracy > 0.96
    assert confidence == pytest.approx(accuracy, abs=0.03)


def test_l1_penalty_keeps_weak_feature_weights_at_zero():
    ftrl = Ftrl()
    state = np.zeros((2, 3, 2), np.float32)
    ftrl.learn(state, (np.array([0, 1]), np.array([1, 0.01], np.float32)), label=1)
    weights = ftrl.weights(state)
    assert weights[0, 0] < 0 < weights[0, 1]
    assert not weights[1:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(3)
    logits = rng.standard_normal((3_000, 3)) * 2
    labels = [
        rng.choice(3, p=probabilities) for probabilities in np.exp(log_softmax(logits))
    ]
    assert fit_temperature(logits * 4, np.array(labels)) == pytest.approx(4, rel=0.1)
