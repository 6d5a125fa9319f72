"""Parameterized ad hoc SQL over the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.schemas import STAR_SPECS, StarTables

# Orders, buyers and revenue per category and day, between the timestamp parameters :start and :end.
CATEGORY_DRILL_DOWN_SQL = """
SELECT p.category,
       CAST(s.sold_at AS DATE) AS sale_date,
       count(*) AS order_count,
       count(DISTINCT s.customer_id) AS buyer_count,
       sum(s.price * s.quantity) AS total_revenue,
       avg(s.price * s.quantity) AS avg_order_value
FROM fact_sales s
JOIN dim_products p USING (product_id)
SEMI JOIN dim_customers c USING (customer_id)
WHERE s.sold_at >= :start AND s.sold_at <= :end
GROUP BY ALL
"""


def run_sql(
    star: StarTables, statement: str, params: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a query over ``dim_products``, ``dim_customers`` and ``fact_sales``.

    Each ``:name`` marker is bound to a literal from ``params``, so values cannot inject SQL. The tables are exposed
    as CTEs scoped to this statement, so callers can share a session and non-query statements are rejected.
    """
    tables = {spec.name: df for spec, df in zip(STAR_SPECS, star)}
    ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in tables)
    query = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    # Spark would interpret a datetime as an instant in the local time zone, but sale times are TIMESTAMP_NTZ.
    literals = {
        name: timestamp_ntz_literal(value) if isinstance(value, datetime) else value
        for name, value in (params or {}).items()
    }
    return star.facts.sparkSession.sql(
        f"WITH {ctes} ({query}\n)", args=literals, **tables
    )
