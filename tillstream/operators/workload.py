"""A fixed query workload for benchmarking table layouts and rollups."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillstream.functions.numbers import MONEY
from tillstream.functions.sql import literal, named_columns
from tillstream.operators import drilldown, funnels, revenue, uniques
from tillstream.operators.checks import row_count
from tillstream.operators.combine import union_by_name
from tillstream.operators.rollups import (
    BRAND_SALES,
    DAILY_FUNNEL,
    DAILY_UNIQUES,
    PURCHASE,
    SESSION_STATE,
    Rollup,
    RollupRows,
    event_measures,
    sale_measures,
)


@dataclass(frozen=True)
class DrillDownParams:
    """Filter values for the drill-down queries."""

    day: date
    first_day: date
    last_day: date
    primary_category: str
    brand: str


def drill_down_queries(
    params: DrillDownParams, user_id: int | None
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return seven queries on the deduplicated facts, used to measure how table layout affects query cost."""
    purchase_filter = f"{PURCHASE} AND event_date = {literal(params.day)}"
    product_filter = f"primary_category = {literal(params.primary_category)} AND brand = {literal(params.brand)}"
    return {
        "purchases_on_day": lambda facts: row_count(
            facts.filter(purchase_filter), "purchases"
        ),
        "users_of_category_and_brand": lambda facts: uniques.distinct_count(
            facts.filter(product_filter), "user_id", "users"
        ),
        "users_and_sessions": uniques.audience,
        "user_journey": lambda facts: drilldown.journey(facts, user_id),
        "cart_abandonment": WORKLOAD_QUERIES["abandon"].from_facts,
        "fact_count": lambda facts: row_count(facts, "facts"),
        "revenue_in_range": lambda facts: drilldown.daily_purchases(
            facts, params.first_day, params.last_day
        ),
    }


@dataclass(frozen=True)
class WorkloadQuery:
    """A query that can be computed from the deduplicated facts or, faster, from ``rollups``.

    ``items`` is a SQL fragment that lists the result's metrics as alternating names and values.
    """

    from_facts: Callable[[DataFrame], DataFrame]
    from_rollups: Callable[..., DataFrame]
    rollups: tuple[Rollup, ...]
    items: str

    def fast_answer(self, rollups: RollupRows) -> DataFrame:
        return self.from_rollups(*(rollups[rollup] for rollup in self.rollups))


WORKLOAD_QUERIES = {
    "funnel": WorkloadQuery(
        from_facts=lambda facts: funnels.step_totals(event_measures(facts)),
        from_rollups=funnels.step_totals,
        rollups=(DAILY_FUNNEL,),
        items="'view', views, 'cart', carts, 'purchase', purchases",
    ),
    "revenue_day": WorkloadQuery(
        from_facts=lambda facts: revenue.daily_revenue(sale_measures(facts)),
        from_rollups=revenue.daily_revenue,
        rollups=(BRAND_SALES,),
        items="CAST(event_date AS STRING), purchase_revenue",
    ),
    "brands": WorkloadQuery(
        from_facts=lambda facts: revenue.best_brands(sale_measures(facts)),
        from_rollups=revenue.best_brands,
        rollups=(BRAND_SALES,),
        items="brand, brand_revenue",
    ),
    "users": WorkloadQuery(
        from_facts=uniques.audience,
        from_rollups=uniques.audience_from_rollups,
        rollups=(DAILY_UNIQUES, SESSION_STATE),
        items="'users', unique_users, 'sessions', unique_sessions",
    ),
    "abandon": WorkloadQuery(
        from_facts=lambda facts: funnels.abandonment(funnels.cart_sessions(facts)),
        from_rollups=funnels.abandonment,
        rollups=(SESSION_STATE,),
        items="'cart_sessions', cart_sessions, 'abandoned_sessions', abandoned_sessions",
    ),
}
WORKLOAD_ROLLUPS = tuple(
    dict.fromkeys(
        rollup for query in WORKLOAD_QUERIES.values() for rollup in query.rollups
    )
)


def compare_facts_to_rollups(facts: DataFrame, rollups: RollupRows) -> DataFrame:
    """Compute each `WORKLOAD_QUERIES` metric from both the deduplicated facts and the merged `WORKLOAD_ROLLUPS`."""

    def unpivot_metrics(name: str, result: DataFrame, value_column: str) -> DataFrame:
        metrics = result.selectExpr(
            f"explode(map({WORKLOAD_QUERIES[name].items})) AS (item, figure)"
        )
        return metrics.selectExpr(
            f"'{name}' AS question",
            "item",
            f"CAST(figure AS {MONEY}) AS {value_column}",
        )

    fact_metrics = (
        unpivot_metrics(name, query.from_facts(facts), "from_facts")
        for name, query in WORKLOAD_QUERIES.items()
    )
    rollup_metrics = (
        unpivot_metrics(name, query.fast_answer(rollups), "from_rollups")
        for name, query in WORKLOAD_QUERIES.items()
    )
    combined = union_by_name([*fact_metrics, *rollup_metrics])
    return combined.groupBy("question", "item").agg(
        *named_columns(from_facts="max(from_facts)", from_rollups="max(from_rollups)")
    )
