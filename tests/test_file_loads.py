"""From CSV files to figures. The shop's traffic is made up, and some rows are corrupted on purpose."""

import csv
from decimal import Decimal

import pytest

from tests.rows import (
    HEADER,
    HOUR,
    csv_line,
    event,
    create_df,
    collect_single_row,
    collect_sorted_tuples,
    write_csv,
)
from tillstream.jobs import file_loads, reports
from tillstream.operators.profiling import PROFILES
from tillstream.schemas import (
    CHECK_HISTORY,
    EXPORT_ROWS,
    FACTS,
    FILE_LOG,
    LEDGER,
    QUARANTINE,
)

INVALID_EVENTS = {
    "invalid_timestamp": event(event_time="yesterday"),
    "invalid_event_type": event(event_type="wish"),
    "missing_product_id": event(product_id=None),
    "invalid_user_id": event(user_id="guest"),
    "negative_price": event(price="-1"),
    "invalid_price": event(price="free"),
    "missing_price_on_purchase": event(event_type="purchase", price=None),
}


def make_session_events(
    user_id: int, event_types: str, start_second: int = 0, **overrides: str | None
) -> list[dict]:
    session_fields = {
        "user_id": str(user_id),
        "user_session": f"visit-{user_id}-{start_second}",
        **overrides,
    }
    return [
        event(start_second + i, event_type, **session_fields)
        for i, event_type in enumerate(event_types.split())
    ]


def make_sample_dataset() -> dict[str, list[dict]]:
    """Return 30 events, grouped by file name, whose metrics can be verified by hand."""
    edge_case_sessions = [
        make_session_events(2, "view", user_session=None),
        make_session_events(3, "view", price="0"),
        make_session_events(4, "view", category_code=None),
    ]
    sessions_by_file = {
        "dirty.csv": [
            INVALID_EVENTS.values(),
            make_session_events(1, "view"),
            make_session_events(1, "view"),
            *edge_case_sessions,
        ],
        "left.csv": [
            make_session_events(5, "cart"),
            make_session_events(6, "cart"),
            make_session_events(7, "view cart"),
            make_session_events(8, "view cart"),
        ],
        "looked.csv": [make_session_events(9, "view"), make_session_events(10, "view")],
        "bought.csv": [
            make_session_events(11, "view cart purchase", price="500"),
            make_session_events(12, "view cart purchase", price="300"),
            make_session_events(13, "purchase", price="100"),
            make_session_events(14, "purchase", price="15", brand=None),
            make_session_events(15, "cart"),
            make_session_events(15, "purchase", 8 * HOUR, price="40"),
        ],
    }
    return {
        file_name: [row for rows in sessions for row in rows]
        for file_name, sessions in sessions_by_file.items()
    }


def test_end_to_end_from_csv_files_to_reports(spark, bare_store, tmp_path):
    for file_name, events in make_sample_dataset().items():
        write_csv(tmp_path / "data" / file_name, events)
    expected_metrics = {
        **{
            "ledger_total": 30,
            "ledger_valid": 22,
            "ledger_quarantined": 7,
            "ledger_duplicates": 1,
        },
        **{
            "total_events": 22,
            "views": 10,
            "carts": 7,
            "purchases": 5,
            "total_revenue": Decimal(955),
        },
        **{
            "unique_users": 15,
            "unique_sessions": 15,
            "cart_abandonment_rate": 0.7143,
            "reconcile_failures": 0,
        },
        **{"view_to_cart": 0.7, "cart_to_purchase": 0.7143, "view_to_purchase": 0.5},
    }
    for _ in range(2):
        assert (
            collect_single_row(
                file_loads.run_from_files(bare_store, [str(tmp_path / "data")])
            )
            == expected_metrics
        )
    assert collect_sorted_tuples(bare_store.read(QUARANTINE), "reject_reason") == [
        (reason,) for reason in sorted(INVALID_EVENTS)
    ]

    def read_report(name: str) -> list[tuple]:
        return collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "reports" / name))
        )

    assert reports.write_reports(bare_store, str(tmp_path / "reports")).count() == 15
    assert read_report("engagement") == [(15, 15, 5, 1.4, 0.3333, 1.0)]
    assert read_report("ordered_funnel") == [(9, 4, 2)]
    assert read_report("bounce_rate") == [(15, 11, 0.7333)]
    assert read_report("cart_abandonment_users") == [(7, 4, 0.5714)]
    assert collect_sorted_tuples(spark.sql("SELECT * FROM v_session_funnel")) == [
        (15, 9, 7, 5, 0.7778, 0.7143)
    ]


def test_load_files_uses_one_batch_per_file_and_reconciles_row_counts(store, tmp_path):
    data_dir = tmp_path / "data"
    write_csv(data_dir / "first.csv", [event(0), event(0), event(user_id="guest")])
    write_csv(data_dir / "again.csv", [event(0)])
    (data_dir / "gappy.csv").write_text(f"{HEADER}\n\n{csv_line(event(1))}\n")
    (data_dir / "stock.csv").write_text("shelf,units\n1,2\n")
    assert not file_loads.load_files(store, str(data_dir), ["first.csv"]).failed_checks

    outcome = file_loads.load_files(
        store, str(data_dir), ["again.csv", "gappy.csv", "stock.csv"]
    )
    assert collect_sorted_tuples(outcome.rows) == [
        ("again.csv", 1, 1, 1, 1, 0, 0, "ok"),
        ("gappy.csv", 2, 1, 1, 1, 0, 0, "fail"),
        ("stock.csv", 1, 0, 0, 0, 0, 0, "fail"),
    ]
    assert outcome.failed_checks == tuple(
        check.name for check in file_loads.LOAD_CHECKS
    )
    assert collect_sorted_tuples(store.read(LEDGER), "total_rows", "valid_rows") == [
        (1, 1),
        (1, 1),
        (3, 1),
    ]
    assert (store.read(FACTS).count(), store.current_facts().count()) == (3, 2)
    assert store.read(CHECK_HISTORY).select("run_id").distinct().count() == 2


def test_file_modified_during_load_is_not_written_to_log(store, tmp_path, monkeypatch):
    source_path = tmp_path / "data" / "growing.csv"
    original_stage_files = file_loads.stage_files

    def stage_then_append_row(*args):
        original_stage_files(*args)
        with source_path.open("a") as file:
            print(csv_line(event(1)), file=file)

    write_csv(source_path, [event(0)])
    monkeypatch.setattr(file_loads, "stage_files", stage_then_append_row)
    with pytest.raises(OSError, match="growing.csv changed"):
        file_loads.load_files(store, str(source_path.parent))
    assert store.read(FILE_LOG).isEmpty()


@pytest.mark.parametrize(
    "name", ["absent.csv", "notes.txt", "../outside.csv", "link.csv"]
)
def test_source_paths_must_be_existing_csv_files_inside_data_dir(spark, tmp_path, name):
    write_csv(tmp_path / "outside.csv", [])
    write_csv(tmp_path / "data" / "notes.txt", [])
    (tmp_path / "data" / "link.csv").symlink_to(tmp_path / "outside.csv")
    with pytest.raises(ValueError, match="not an existing .csv file"):
        file_loads.resolve_source_paths(spark, str(tmp_path / "data"), [name])


def test_profile_files_writes_all_profiles(spark, tmp_path):
    write_csv(tmp_path / "one.csv", [event(), event(), *INVALID_EVENTS.values()])
    profile = collect_single_row(
        file_loads.profile_files(
            spark, str(tmp_path / "one.csv"), str(tmp_path / "profiles")
        )
    )
    count_columns = (
        "total_rows",
        "bad_timestamp",
        "invalid_event_type",
        "unparsable_price",
        "duplicate_rows",
    )
    assert [profile[name] for name in count_columns] == [9, 1, 1, 2, 3]
    assert {path.name for path in (tmp_path / "profiles").iterdir()} == {
        profile_fn.__name__ for profile_fn in PROFILES
    }


def test_write_sample_preserves_source_order_and_values(spark, tmp_path):
    events = [event(brand=brand) for brand in (" padded ", 'say "hi", twice', "plain")]
    rows = [{"row_no": row_no, **fields} for row_no, fields in enumerate(events)]
    file_loads.write_sample(
        create_df(spark, EXPORT_ROWS, rows[::-1]), str(tmp_path / "sample")
    )
    (sample_file,) = (tmp_path / "sample").glob("*.csv")
    assert list(csv.DictReader(sample_file.read_text().splitlines())) == events
