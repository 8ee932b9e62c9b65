"""Test the ordinal regression model and its accuracy on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.ordinal import OrdinalModel, SparseRows
from tallyhouse.llm.tables import DOCUMENTS, LABELS
from tallyhouse.llm.toxicity import fit_toxicity
from tests.llm.corpus import random_words, collect_by_id, make_documents, sample_dir
from tests.support import make_dataframe, to_sorted_rows


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    dense = rng.normal(size=(6000, 3))
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    features = SparseRows(*np.nonzero(dense), dense.ravel(), dense.shape)
    model = OrdinalModel.fit(features, grades, np.ones(len(dense)))

    assert model.weights == pytest.approx(weights, abs=0.12)
    assert model.thresholds == pytest.approx(thresholds, abs=0.12)
    assert model.exceeding(features).sum(axis=1).mean() == pytest.approx(
        grades.mean(), abs=0.02
    )


def test_severity_generalizes_to_unseen_word_forms(spark):
    # Synthetic insults: one stem for each grade above 0.
    stems = ["", "blargh", "snorf", "grüzzl"]
    filler = random_words(0, 200)
    rng = random.Random(1)

    def make_text(grade):
        insult = stems[grade] + rng.choice(filler)[:3] if grade else ""
        return " ".join([*rng.choices(filler, k=rng.randint(5, 200)), insult])

    grades = [n % 4 for n in range(600)]
    labels = make_dataframe(
        spark, "doc_id bigint, grade int", [*enumerate(grades), (0, None), (9999, 3)]
    )
    model = fit_toxicity(
        make_documents(spark, map(make_text, grades)), labels, rows_per_class=140
    )
    unseen_texts = [" ".join([*filler[:50], f"{stem.upper()}ESQUE!"]) for stem in stems]
    scores = collect_by_id(model.score(make_documents(spark, unseen_texts)))

    assert [scores[n]["grade"] for n in range(4)] == [0, 1, 2, 3]
    assert [scores[n]["severity"] for n in range(4)] == pytest.approx(
        [0, 1, 2, 3], abs=0.3
    )
    assert [scores[n]["toxic"] for n in range(4)] == [False, True, True, True]


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark):
    docs, labels = (
        spec.read(spark, sample_dir("sf0.1")) for spec in (DOCUMENTS, LABELS)
    )
    labels = labels.withColumnRenamed("toxic", "grade")
    is_held_out = F.col("doc_id") % 4 == 0
    model = fit_toxicity(docs, labels.filter(~is_held_out), levels=3)
    ground_truth = labels.filter(is_held_out).selectExpr("doc_id", "grade > 0 AS truth")
    predictions = model.score(docs).join(ground_truth, "doc_id")
    positive_rates = dict(
        to_sorted_rows(
            predictions.groupBy("truth").agg(F.avg(F.col("toxic").cast("int")))
        )
    )

    assert positive_rates[True] >= 0.9 and positive_rates[False] <= 0.01
    assert len(model.regression.thresholds) == 3 and all(
        np.diff(model.regression.thresholds) > 0
    )


@pytest.mark.parametrize("grades", [[], [0, 0], [1, None]])
def test_predicts_non_toxic_when_either_label_class_is_missing(spark, grades):
    docs = make_documents(spark, ["one text", "another"])
    model = fit_toxicity(
        docs, make_dataframe(spark, "doc_id bigint, grade int", enumerate(grades))
    )
    assert to_sorted_rows(model.score(docs)) == [
        (n, 0.0, 0, 0.0, False) for n in range(2)
    ]
