import pytest

from tests.rows import (
    DAY,
    event,
    fact,
    assign_offsets,
    collect_sorted_tuples,
    write_csv,
)
from tests.stores import append_rows
from tillstream import cli
from tillstream.schemas import FACTS, OUTBOX


def test_end_to_end_from_landing_zone_to_query_results(spark, tmp_path, capsys):
    store_path = str(tmp_path / "store")
    landing_dir = tmp_path / "drop"
    write_csv(
        landing_dir / "inbox" / "today.csv",
        [event(0), event(1, "cart"), event(2, "purchase", price="12.34")],
    )
    assert cli.main(["init", store_path]) == 0
    assert cli.main(["ingest", store_path, str(landing_dir)]) == 0
    assert cli.main(["health", store_path, "--strict"]) == 1
    assert cli.main(["load", store_path]) == 0
    assert cli.main(["quality", store_path]) == 0
    for command in (
        ["sql", store_path, "SELECT total_revenue FROM v_kpi_summary"],
        ["charts", store_path, "cards"],
    ):
        capsys.readouterr()
        assert cli.main(command) == 0
        assert "12.34" in capsys.readouterr().out


def test_publish_writes_export_to_outbox(bare_store, tmp_path):
    write_csv(tmp_path / "export.csv", [event(), event(user_session=None)])
    assert (
        cli.main(["publish", bare_store.root, str(tmp_path / "export.csv"), "shop"])
        == 0
    )
    assert cli.main(["recover", bare_store.root]) == 0
    assert collect_sorted_tuples(bare_store.read(OUTBOX), "row_no", "topic", "key") == [
        (1, "shop", b"s1"),
        (2, "shop", None),
    ]


def test_score_carts_uses_saved_model(spark, bare_store, tmp_path):
    append_rows(
        bare_store,
        FACTS,
        assign_offsets([fact(0, "cart"), fact(DAY, "cart", user_session="later")]),
    )
    model_path = str(tmp_path / "model")
    scores_path = str(tmp_path / "scores")
    assert (
        cli.main(["train-cart-model", bare_store.root, "2019-10-16", model_path]) == 0
    )
    assert (
        cli.main(
            ["score-carts", bare_store.root, model_path, "2019-10-16", scores_path]
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(scores_path), "user_session", "abandon_probability > 0.5"
    ) == [("later", True)]


def test_predefined_query_prints_results(spark, shop_folder, capsys):
    assert cli.main(["query", "profile_event_mix", shop_folder]) == 0
    assert "share_pct" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("text", "start"), [("latest", "latest"), ('{"2": 120}', {2: 120})]
)
def test_start_option_accepts_keyword_or_partition_offsets(text, start):
    assert cli.parse_args(["load", "store", "--start", text]).start == start
