"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from tillstream.models import abandonment
from tillstream.operators.scoring import score_records, valid_events
from tillstream.plans import inputs
from tillstream.plans.index import QUERIES
from tillstream.schemas import FACTS, LOG
from tillstream.scratch import materialize
from tillstream.session import overridden


def get_plan_without_broadcast(df: DataFrame) -> str:
    """Return the physical plan with automatic broadcast joins disabled to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with overridden(df.sparkSession, settings), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return re.sub(r"#\d+L?", "", output.getvalue())


def test_scoring_parses_each_payload_once_without_shuffle_or_python_udf(
    spark, shop_folder
):
    plan = get_plan_without_broadcast(
        valid_events(score_records(inputs.read(spark, shop_folder, LOG)))
    )
    assert plan.count("from_json(") == 1
    assert not re.search("Exchange|Python", plan)


def test_partial_deduplication_runs_before_shuffle(spark, shop_folder):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_plan_without_broadcast(inputs.facts(spark, shop_folder)),
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("top_brands", "EqualTo(event_type,purchase)"),
        ("purchases_in_date_range", "GreaterThanOrEqual(event_date,"),
        ("user_journey", "EqualTo(user_id,"),
    ],
)
def test_deduplication_allows_predicate_pushdown_and_column_pruning(
    spark, shop_folder, name, pushed
):
    (scan,) = re.findall(
        "FileScan.*", get_plan_without_broadcast(QUERIES[name](spark, shop_folder))
    )
    assert pushed in scan
    assert "category_code" not in scan


@pytest.mark.parametrize(
    "name",
    [
        "abandoned_cart_recovery",
        "batch_write_audit",
        "kpi_summary",
        "log_backlog",
        "monitor_rates",
        "ordered_funnel",
    ],
)
def test_plan_has_no_cartesian_product_or_forced_broadcast(spark, shop_folder, name):
    assert not re.search(
        "Cartesian|Broadcast",
        get_plan_without_broadcast(QUERIES[name](spark, shop_folder)),
    )


def test_reconciliation_scans_facts_five_times(spark, shop_folder, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(
        "tillstream.sources.rollup_writes.materialize", capture_plan_and_materialize
    )
    capture_plan_and_materialize(QUERIES["reconcile_rollups"](spark, shop_folder))
    assert "".join(plans).count(f"{FACTS.name}.parquet") == 5


def test_abandonment_model_preaggregates_sessions_before_every_shuffle(
    spark, shop_folder
):
    plan = get_plan_without_broadcast(
        abandonment.build_examples(inputs.read(spark, shop_folder, FACTS))
    )
    assert (
        len(re.findall(r"Exchange.*\n.*(?:Partial|partial_)", plan))
        == plan.count("Exchange")
        == 3
    )
