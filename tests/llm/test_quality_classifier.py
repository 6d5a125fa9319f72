"""Tests for the quality classifier's held-out accuracy, features, calibration and persistence."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import EDGE_CASE_TEXTS, documents, prose, table
from tillhouse.llm.quality_classifier import (
    QualityModel,
    filter_by_quality_score,
    quality_score,
    compute_text_statistics,
    train_quality_model,
)
from tillhouse.llm.queries import quality_scores, read_table, load_training_labels

LABEL_SCHEMA = "doc_id long, label int"
# Every third text is deliberately corrupted.
TEXTS = [
    prose(n, 30 + n) if n % 3 else prose(n, 30 + n).upper().replace(" ", "!! ")
    for n in range(150)
]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [*enumerate([*TEXTS, None, ""]), (None, "no id"), (1, TEXTS[1])]
    )
    labels = [
        *((n, int(n % 3 > 0)) for n in range(152)),
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    return train_quality_model(
        docs, table(spark, labels, LABEL_SCHEMA), n_features=1024
    )


def test_classifies_held_out_rows_accurately(spark, medium_data):
    scores_df = quality_scores(spark, medium_data)
    held_out = (
        scores_df.filter("held_out")
        .join(read_table(spark, medium_data, "labels"), "doc_id")
        .collect()
    )
    assert (
        sum(row.predicted == row.quality for row in held_out)
        >= 0.97 * len(held_out)
        > 50
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in held_out
    )
    training_ids = {
        row.doc_id for row in load_training_labels(spark, medium_data).collect()
    }
    assert not training_ids & {row.doc_id for row in held_out}


def test_features_approximate_gaussian_kernel(model):
    statistics = compute_text_statistics(pa.array(TEXTS))
    standardised = np.clip((statistics - model.centre) / model.spread, -4, 4)
    kernel = np.exp(
        -np.square(standardised[:, None] - standardised).sum(axis=2) / (2 * 5.0**2)
    )
    assert (
        np.abs(model.features(statistics) @ model.features(statistics).T - kernel).max()
        < 0.12
    )


def test_calibration_is_monotonic(model):
    assert np.all(np.diff(model.raw_scores) > 0) and np.all(
        np.diff(model.probabilities) >= 0
    )
    assert (model.probabilities[0], model.probabilities[-1]) == (0, 1)


def test_reloaded_model_preserves_high_quality_rows_and_scores_full_text(
    spark, model, tmp_path
):
    model.save(spark, f"{tmp_path}/model.json")
    text_with_corrupt_suffix = prose(500) + prose(501, 50_000).upper().replace(
        " ", "!! "
    )
    docs = documents(
        spark,
        [
            (None, prose(500)),
            (None, prose(500)),
            (1, text_with_corrupt_suffix),
            (2, None),
            (3, " "),
        ],
    )
    filtered_df = filter_by_quality_score(
        docs, QualityModel.load(spark, f"{tmp_path}/model.json")
    )
    assert filtered_df.collect() == docs.filter("doc_id IS NULL").collect()


def test_text_statistics_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "a b", "c a b c", *TEXTS[:3]]
    unbatched = [
        compute_text_statistics(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert (
        np.array_equal(compute_text_statistics(pa.array(texts)), unbatched)
        and np.isfinite(unbatched).all()
    )


@pytest.mark.parametrize(
    "n_documents, labels, expected", [(0, [], 1), (3, [], 1), (3, [(0, 0), (1, 0)], 0)]
)
def test_scores_are_constant_with_fewer_than_two_classes(
    spark, n_documents, labels, expected
):
    fitted_model = train_quality_model(
        documents(spark, enumerate(TEXTS[:n_documents])),
        table(spark, labels, LABEL_SCHEMA),
    )
    scores_df = documents(spark, enumerate([*TEXTS[:3], None])).select(
        quality_score(col("text"), fitted_model)
    )
    assert [row[0] for row in scores_df.collect()] == [expected] * 3 + [0]
