"""Tests that the ordinal model recovers known parameters and grades unseen documents. The "insults" are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    documents,
    make_labels_df,
    make_edge_case_rows,
    generate_words,
    collect_rows,
    get_sample_data_dir,
)
from tickerloom.llm.ordinal import exceedance_probabilities, fit_ordinal
from tickerloom.llm.tables import DOCUMENTS, LABELS
from tickerloom.llm.toxicity import SeverityModel, fit_severity_model, grade_toxicity
from tickerloom.llm.words import Vocabulary, Words

INSULTS = {0: [], 1: ["Twit"], 2: ["blockheaded,"], 5: ["“WRETCH”"]}


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 4)) < 0.3
    weights = np.array([3, 1.5, 0, 0.5])
    thresholds = np.array([1, 2.5, 4])
    grades = (
        rng.random((20_000, 1))
        < exceedance_probabilities(features @ weights, thresholds)
    ).sum(axis=1)
    fitted_params = fit_ordinal(
        [np.flatnonzero(column) for column in features.T], grades, l1=1
    )
    np.testing.assert_allclose(
        np.concatenate(fitted_params), np.concatenate([weights, thresholds]), atol=0.12
    )


def test_fit_matches_gradient_descent_on_dense_likelihood():
    rng = np.random.default_rng(1)
    features = rng.random((300, 4)) < 0.4
    grades = np.digitize(features @ [2, 1, -1, 0.3] + rng.logistic(size=300), [1, 2.5])

    def loss(params: np.ndarray) -> float:
        weights = params[:4]
        thresholds = np.array([-np.inf, *params[4:], np.inf])
        lower_cdf, upper_cdf = (
            1 / (1 + np.exp(features @ weights - thresholds[grades + offset]))
            for offset in (0, 1)
        )
        return (
            -np.log(upper_cdf - lower_cdf).sum()
            + 0.5 * weights.sum()
            + 0.2 / 2 * weights @ weights
        )

    reference_params = np.array([0, 0, 0, 0, 0, 1.0])
    for _ in range(1500):
        reference_params -= 0.005 * np.array(
            [
                (loss(reference_params + step) - loss(reference_params - step)) / 2e-6
                for step in 1e-6 * np.eye(6)
            ]
        )
        reference_params[:4] = reference_params[:4].clip(0)
    fitted_params = fit_ordinal(
        [np.flatnonzero(column) for column in features.T], grades, l1=0.5, l2=0.2
    )
    np.testing.assert_allclose(
        np.concatenate(fitted_params), reference_params, atol=0.01
    )


def test_severities_match_hand_computed_values_and_toxic_threshold_is_exclusive(spark):
    # Each of the two words triples the odds. The baseline odds are 1:1 for grade > 0 and 1:9 for grade > 1.
    vocabulary = Vocabulary(Words.plain(pa.array(["twit oaf"])).hashes())
    model = SeverityModel(
        vocabulary, np.log([3, 3]), np.log([1, 9]), np.array([0, 1, 4])
    )
    rows = collect_rows(
        grade_toxicity(
            documents(spark, ["hello", "twit, TWIT!", "oaf and twit"]), model
        ).orderBy("doc_id")
    )
    assert [row["expected_severity"] for row in rows] == pytest.approx(
        [0.4 + 4 * 0.1, 0.5 + 4 * 0.25, 0.4 + 4 * 0.5]
    )
    assert rows[0]["p_toxic"] == 0.5 and [row["toxic"] for row in rows] == [
        False,
        True,
        True,
    ]


def test_fit_retains_thousands_of_toxic_words_as_features(spark):
    insults = [f"x{i}" for i in range(2100)]
    texts = [f"{insult} a{copy}{insult[1:]}" for insult in insults for copy in range(8)]
    texts += [f"b{i}" for i in range(3 * len(texts))]
    docs_df = spark.createDataFrame(
        pa.table({"doc_id": range(len(texts)), "text": texts})
    )
    fitted_model = fit_severity_model(
        docs_df,
        docs_df,
        grade="startswith(text, 'x')",
        flag_grades=1,
        max_examples=len(texts),
    )
    assert len(fitted_model.features) == len(insults)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    grades = rng.choices(list(INSULTS), [5, 1, 1, 1], k=800)
    docs_df = documents(
        spark, [generate_words(rng, 40) + INSULTS[grade] for grade in grades]
    )
    labels_df = make_labels_df(
        spark,
        "severity",
        [*enumerate(grades), (None, 5), (3, None), (10**6, 5), (0, grades[0])],
    )
    return fit_severity_model(docs_df, labels_df, grade="severity")


def test_grades_unseen_documents_with_shared_weights_and_ordered_thresholds(
    spark, model
):
    rng = random.Random(1)
    texts = [generate_words(rng, 40) + insults for insults in INSULTS.values()]
    rows_by_id = collect_by_id(
        grade_toxicity(
            documents(
                spark,
                [*texts, "you blockheads", generate_words(rng, 200_000) + ["twit"]],
            ),
            model,
        )
    )
    assert np.all(np.diff(model.thresholds) > 0) and len(model.thresholds) == 3
    assert [rows_by_id[doc_id]["grade"] for doc_id in range(4)] == list(INSULTS)
    assert [
        rows_by_id[doc_id]["expected_severity"] for doc_id in range(4)
    ] == pytest.approx(list(INSULTS), abs=0.3)
    assert [rows_by_id[doc_id]["toxic"] for doc_id in (0, 1, 2, 3, 5)] == [
        False,
        True,
        True,
        True,
        True,
    ]
    assert rows_by_id[4]["p_toxic"] > rows_by_id[0]["p_toxic"]


def test_edge_case_rows_are_non_toxic_and_empty_input_returns_no_rows(spark, model):
    rows = collect_rows(grade_toxicity(documents(spark, make_edge_case_rows()), model))
    assert [(row["grade"], row["toxic"]) for row in rows] == [(0, False)] * len(
        make_edge_case_rows()
    )
    assert grade_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "severity"), [([], 0), ([(-1, 2), (-5, 2), (-6, 2)], 2)]
)
def test_predicts_constant_severity_with_fewer_than_two_distinct_grades(
    spark, labels, severity
):
    docs_df = documents(spark, make_edge_case_rows())
    rows = collect_rows(
        grade_toxicity(
            docs_df, fit_severity_model(docs_df, make_labels_df(spark, "toxic", labels))
        )
    )
    assert {(row["expected_severity"], row["toxic"]) for row in rows} == {
        (severity, severity > 0)
    }


def test_splits_binary_labels_into_grades_and_classifies_holdout_accurately(spark):
    docs_df, labels_df = (
        table.read(spark, get_sample_data_dir("sf0.1")) for table in (DOCUMENTS, LABELS)
    )
    fitted_model = fit_severity_model(docs_df, labels_df.filter("doc_id % 5 != 0"))
    holdout_df = labels_df.filter("doc_id % 5 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    predictions_df = grade_toxicity(docs_df, fitted_model).join(holdout_df, "doc_id")
    recall, false_positive_rate = predictions_df.selectExpr(
        *(
            f"avg(int(toxic)) FILTER (WHERE {condition})"
            for condition in ("truth", "NOT truth")
        )
    ).first()
    assert fitted_model.grades.tolist() == [0, 1, 2, 3]
    assert recall > 0.85 and false_positive_rate < 0.01
