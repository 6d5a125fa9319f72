"""Predict the probability that a customer orders again within a given horizon.

The model is a logistic regression on customer recency, frequency and tenure. Training features are computed
as of one horizon before the cutoff, so that the labels are fully observed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, datediff, exp, expr, lit

from tillhouse.functions.dates import truncate_to_day
from tillhouse.models.persistence import JsonModel, settled
from tillhouse.runtime import scratch_space

HORIZON_DAYS = 91
REGULARIZATION = 0.001

_FEATURES = {
    "shopping_days": "log1p(size(ages))",
    "days_since_last": "log1p(array_min(ages))",
    "days_since_first": "log1p(array_max(ages))",
    "activity_last_month": "log1p(aggregate(ages, 0D, (total, age) -> total + exp(-age / 30)))",
    "activity_last_season": "log1p(aggregate(ages, 0D, (total, age) -> total + exp(-age / 120)))",
    "usual_visits_missed": "log1p(array_min(ages) * size(ages) / (array_max(ages) - array_min(ages) + 30))",
}


def daily_customer_orders(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Count ``orders`` per known customer and ``day``. This is the only input the model needs from the facts."""
    daily_orders = facts.groupBy("customer_id", truncate_to_day().alias("day")).agg(
        count("*").alias("orders")
    )
    return daily_orders.join(customers, "customer_id", "left_semi")


def _build_features_and_labels(
    daily_orders: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Return features as of the cutoff and the ``bought_again`` label for each customer with prior orders."""
    orders_with_age = daily_orders.withColumn("age", datediff(lit(cutoff), "day"))
    # The collected list is bounded: at most one entry per customer per calendar day.
    customers = orders_with_age.groupBy("customer_id").agg(
        expr("sort_array(collect_list(IF(age > 0, age, NULL))) AS ages"),
        expr("sum(IF(age > 0, orders, 0)) AS past_orders"),
        expr(f"bool_or(age <= 0 AND age > -{horizon_days}) AS bought_again"),
    )
    return customers.filter("past_orders > 0").withColumns(
        {name: expr(sql) for name, sql in _FEATURES.items()}
    )


@dataclass(frozen=True)
class RepeatPurchaseModel(JsonModel):
    """Logistic regression for repeat purchases, stored as an intercept and one weight per feature."""

    horizon_days: int
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, daily_orders: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
    ) -> RepeatPurchaseModel:
        """Fit on ``daily_customer_orders`` before ``cutoff``. With too little history, the model predicts 0.5."""
        history = daily_orders.filter(col("day") < cutoff)
        with scratch_space(daily_orders.sparkSession) as scratch:
            examples = scratch.keep(
                _build_features_and_labels(
                    history, cutoff - timedelta(horizon_days), horizon_days
                ).drop("ages")
            )
            if examples.isEmpty():
                return cls(horizon_days, 0.0, {})
            features = array_to_vector(array(*_FEATURES)).alias("features")
            training_df = examples.select(
                features, expr("double(bought_again) AS label")
            )
            lr_model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(
                training_df
            )
        return cls(
            horizon_days,
            settled(lr_model.intercept),
            dict(zip(_FEATURES, map(settled, lr_model.coefficients))),
        )

    def predict(self, daily_orders: DataFrame, cutoff: date) -> DataFrame:
        """Return ``probability`` and ``bought_again`` to date for each customer who ordered before ``cutoff``."""
        log_odds = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        probability = (1 / (1 + exp(-log_odds))).alias("probability")
        return _build_features_and_labels(
            daily_orders, cutoff, self.horizon_days
        ).select("customer_id", "past_orders", "bought_again", probability)
