"""Segment customers by recency, frequency and monetary value (RFM) using k-means.

All three measures are heavy-tailed, so they are log-transformed and standardised before computing distances.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, expr, lit, log1p, stddev_pop

from tillhouse.analytics.customers import aggregate_customer_activity, with_recency
from tillhouse.models.persistence import JsonModel, settled
from tillhouse.runtime import materialize

MEASURES = ("recency_days", "order_count", "total_spend")
NUM_SEGMENTS = 5
POINTS_PER_TASK = 50_000
SEED = 1


def build_customer_profiles(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute RFM measures per known customer from sales of at least one unit at a finite, non-negative price."""
    sales = facts.filter("quantity >= 1 AND price >= 0 AND price < double('Infinity')")
    return with_recency(
        materialize(aggregate_customer_activity(sales, customers))
    ).select("customer_id", *MEASURES)


@dataclass(frozen=True)
class SegmentModel(JsonModel):
    """Scaling parameters for each measure and the cluster centres, sorted by ascending spend."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> SegmentModel:
        log_measures = [log1p(measure) for measure in MEASURES]
        stats = (array(*map(agg_func, log_measures)) for agg_func in (avg, stddev_pop))
        num_customers, means, stddevs = profiles.agg(count("*"), *stats).first()
        zeros = [0.0] * len(MEASURES)
        if not num_customers:
            return cls(zeros, zeros, [zeros])
        scaler = cls([*map(settled, means)], [*map(settled, stddevs)], [zeros])
        if not any(scaler.deviations):
            return scaler
        # K-means initialization depends on partitioning and row order, so pin both for reproducibility.
        partitioned_df = profiles.repartition(
            math.ceil(num_customers / POINTS_PER_TASK), "customer_id"
        )
        features_df = partitioned_df.sortWithinPartitions("customer_id").select(
            array_to_vector(scaler._point()).alias("features")
        )
        kmeans_model = KMeans(k=num_segments, seed=SEED, maxIter=50, tol=0.01).fit(
            features_df
        )
        centres = ([*map(settled, centre)] for centre in kmeans_model.clusterCenters())
        return replace(scaler, centres=sorted(centres, key=lambda centre: centre[::-1]))

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest cluster centre."""
        distances_sql = ", ".join(
            " + ".join(
                f"power(point[{axis}] - ({value!r}D), 2)"
                for axis, value in enumerate(centre)
            )
            for centre in self.centres
        )
        distances_df = profiles.withColumn("point", self._point()).withColumn(
            "distances", expr(f"array({distances_sql})")
        )
        return distances_df.selectExpr(
            *profiles.columns,
            "int(array_position(distances, array_min(distances))) - 1 AS segment",
        )

    def _point(self) -> Column:
        return array(
            *(
                (log1p(measure) - mean) / stddev if stddev else lit(0.0)
                for measure, mean, stddev in zip(MEASURES, self.means, self.deviations)
            )
        )
