"""Quality classifier: kernel ridge regression on text statistics, calibrated with isotonic regression.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training solves one linear system
whose size is independent of the data. Spark tasks aggregate its normal equations over the labelled rows. A fifth of
those rows is held out from the fit and used to calibrate raw scores into probabilities.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from tillhouse.filesystem import FileSystem
from tillhouse.llm.arrays import (
    Words,
    count_hashes,
    hash_run_keys,
    iter_text_slices,
    to_utf8_buffers,
)
from tillhouse.llm.shipping import ship_library
from tillhouse.llm.text import STOP_WORDS
from tillhouse.operators.joins import lookup_join
from tillhouse.runtime import scratch_space

# Byte classes to count. All other bytes map to an extra catch-all class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&<>",
    "|",
    "\n",
)
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (i for i, members in enumerate(_BYTE_CLASSES) if chr(byte) in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_N_STATISTICS = len(_BYTE_CLASSES) + 7

_CALIBRATION_FOLDS = 5
_CALIBRATION_STEPS = 200
_AGGREGATION_TASKS = 16
# Clip z-scores to this magnitude so that outliers keep some kernel similarity to the training data.
_CLIP_LIMIT = 4.0


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters needed to score a text, a few tens of kilobytes in total."""

    centre: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    coefficients: np.ndarray
    intercept: float
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return random Fourier features that approximate a Gaussian kernel on the standardised statistics."""
        angles = (
            np.clip((statistics - self.centre) / self.spread, -_CLIP_LIMIT, _CLIP_LIMIT)
            @ self.directions
        )
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])

    def raw_score(self, statistics: np.ndarray) -> np.ndarray:
        return self.intercept + self.features(statistics) @ self.coefficients

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1, or 0 for texts with no words."""
        calibrated = np.interp(
            self.raw_score(statistics), self.raw_scores, self.probabilities
        )
        return np.where(statistics[:, 0] > 0, np.clip(calibrated, 0, 1), 0.0)

    def save(self, spark: SparkSession, path: str) -> None:
        FileSystem(spark, path).write_text(
            path, json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        params = json.loads(FileSystem(spark, path).read_text(path))
        return cls(
            **{
                name: np.array(value) if isinstance(value, list) else value
                for name, value in params.items()
            }
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 5.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train on ``(doc_id, text)`` rows joined to binary ``(doc_id, label)`` rows, using only text features.

    Null ids, null labels and texts with no words are excluded. Multiple labels for an id are averaged, and
    documents are not deduplicated. If only one class is present, the model always predicts that class; if there
    are no labels, it predicts 1. Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_library(spark)
    doc_labels = labels.select("doc_id", col("label").cast("double")).filter(
        "label IN (0, 1)"
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    # Split on a hash of the text so that duplicates of training texts cannot leak into the calibration set.
    is_calibration = pmod(xxhash64(lit(seed), "text"), lit(_CALIBRATION_FOLDS)) == 0
    stats_udf = arrow_udf(_compute_statistics_array, "array<double>")
    stats_df = documents.select(
        "doc_id", stats_udf("text").alias("statistics"), is_calibration.alias("spare")
    )

    with scratch_space(spark) as scratch:
        examples = scratch.keep(
            lookup_join(stats_df, doc_labels, "doc_id").drop("doc_id")
        ).filter("statistics[0] > 0")
        stat_columns = [col("statistics")[i] for i in range(_N_STATISTICS)]
        means, stddevs, positive_rate, min_split_count = examples.agg(
            array(*(coalesce(avg(column), lit(0.0)) for column in stat_columns)),
            array(
                *(greatest(stddev_pop(column), lit(0.02)) for column in stat_columns)
            ),
            coalesce(avg("label"), lit(1.0)),
            expr(
                "least(count_if(spare AND label < 0.5), count_if(spare AND label >= 0.5), count_if(NOT spare))"
            ),
        ).first()
        # Use all rows for both steps if the calibration split lacks a class or the training split is empty.
        train_df, calibration_df = (
            (examples.filter("NOT spare"), examples.filter("spare"))
            if min_split_count
            else (examples, examples)
        )

        directions = np.random.default_rng(seed).normal(
            0, 1 / bandwidth, (_N_STATISTICS, n_features // 2)
        )
        unfitted = np.zeros(0)
        model = QualityModel(
            np.array(means),
            np.array(stddevs),
            directions,
            unfitted,
            positive_rate,
            unfitted,
            unfitted,
        )
        return _calibrate(_fit_ridge(model, train_df, ridge), calibration_df)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return the probability that the full text is high quality. Null texts and texts with no words score 0."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    model.probability(compute_text_statistics(chunk))
                    for chunk in iter_text_slices(texts)
                ]
            )
        )

    ship_library(SparkSession.active())
    return arrow_udf(score_batch, "double")(text)


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, preserving all columns."""
    return documents.filter(quality_score(col("text"), model) >= threshold)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of statistics per text: word count, word length, and stop word, repetition and byte ratios."""
    data, offsets = to_utf8_buffers(texts)
    words = Words.of(data, offsets)

    def sum_per_text(rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, len(texts))

    n_words = sum_per_text(words.rows)
    in_same_text = words.rows[2:] == words.rows[:-2]
    trigrams = hash_run_keys(
        hash_run_keys(words.hashes[:-2], words.hashes[1:-1]), words.hashes[2:]
    )
    trigram_rows, _, trigram_counts = count_hashes(
        words.rows[2:][in_same_text], trigrams[in_same_text]
    )
    rows, terms, counts = count_hashes(words.rows, words.hashes)
    is_consecutive_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )
    word_counts = [
        sum_per_text(words.rows, words.lengths <= 3),
        sum_per_text(rows, counts * np.isin(terms, _STOP_WORD_HASHES)),
        sum_per_text(rows, counts - 1),
        sum_per_text(trigram_rows, trigram_counts - 1),
        sum_per_text(words.rows[1:], is_consecutive_repeat),
    ]

    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_LOOKUP), np.uint8)
    byte_counts = [
        np.diff(np.searchsorted(np.flatnonzero(classes == i), offsets))
        for i in range(len(_BYTE_CLASSES))
    ]
    # Additive smoothing prevents extreme ratios for very short texts.
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log((sum_per_text(words.rows, words.lengths) + 25) / (n_words + 5)),
            *(count / (n_words + 1) for count in word_counts),
            *(count / (np.diff(offsets) + 20) for count in byte_counts),
        ]
    )


def _hash_terms(text: str) -> np.ndarray:
    words = Words.of(*to_utf8_buffers(pa.array([text])))
    return count_hashes(words.rows, words.hashes)[1]


_STOP_WORD_HASHES = _hash_terms(
    " ".join(f"{word} {word.capitalize()}" for word in STOP_WORDS)
)


def _compute_statistics_array(texts: pa.Array) -> pa.Array:
    values = np.concatenate(
        [compute_text_statistics(chunk) for chunk in iter_text_slices(texts)]
    ).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, _N_STATISTICS, dtype=np.int32), values
    )


def _to_statistics_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, _N_STATISTICS)


def _fit_ridge(model: QualityModel, examples: DataFrame, ridge: float) -> QualityModel:
    n_features = 2 * model.directions.shape[1]

    def sum_equations(partials: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(partials)
        if np.ndim(total):
            yield pa.record_batch({"equations": [total.tobytes()]})

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        features = model.features(_to_statistics_matrix(batch["statistics"]))
        return features.T @ np.column_stack(
            [features, batch["label"].to_numpy() - model.intercept]
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return sum_equations(map(compute_normal_equations, batches))

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return sum_equations(
            np.frombuffer(partial.as_py())
            for batch in batches
            for partial in batch["equations"]
        )

    partition_sums = examples.mapInArrow(aggregate_partition, "equations binary")
    merged_sums = (
        partition_sums.repartition(_AGGREGATION_TASKS)
        .mapInArrow(merge_partial_sums, "equations binary")
        .collect()
    )
    system = sum(
        (np.frombuffer(row.equations) for row in merged_sums),
        np.zeros(n_features * (n_features + 1)),
    ).reshape(n_features, -1)
    return replace(
        model,
        coefficients=np.linalg.solve(
            system[:, :-1] + ridge * np.eye(n_features), system[:, -1]
        ),
    )


def _calibrate(model: QualityModel, examples: DataFrame) -> QualityModel:
    """Fit isotonic regression (pool adjacent violators) on a histogram of raw scores with a fixed number of bins."""

    def compute_raw_score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.raw_score(_to_statistics_matrix(statistics)))

    scored = examples.select(
        arrow_udf(compute_raw_score, "double")("statistics").alias("raw"), "label"
    )
    score_bin = expr(
        f"round(least(greatest(raw, -1), 2) * {_CALIBRATION_STEPS})"
    ).alias("step")
    pools: list[np.ndarray] = []
    for _, *sums in sorted(
        scored.groupBy(score_bin)
        .agg(F.count("*"), F.sum("raw"), F.sum("label"))
        .collect()
    ):
        pool = np.array(sums, float)
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool += pools.pop()
        pools.append(pool)
    n_rows, raw_sums, label_sums = np.array(
        pools or [[1, model.intercept, model.intercept]]
    ).T
    return replace(
        model, raw_scores=raw_sums / n_rows, probabilities=label_sums / n_rows
    )
