"""The payloads here are made up, and most are corrupted on purpose."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

from tests.rows import (
    START,
    event,
    create_df,
    collect_single_row,
    records,
    collect_sorted_tuples,
)
from tillstream.operators import scoring
from tillstream.schemas import LOG


def score_payloads(spark, payloads):
    return scoring.score_records(create_df(spark, LOG, records(payloads)))


def collect_in_offset_order(df, *columns) -> list[tuple]:
    return [row[1:] for row in collect_sorted_tuples(df, "kafka_offset", *columns)]


def test_json_fields_are_extracted_as_unmodified_strings(spark):
    brands = {
        '{"other": 1, "brand": " Pad "}': " Pad ",
        '{"brand": ""}': "",
        r'{"brand": "é\"\n"}': 'é"\n',
        '{"brand": 12345678901234567890123}': "12345678901234567890123",
        '{"brand": true}': "true",
        '{"brand": [1,{"a":null}]}': '[1,{"a":null}]',
        '{"brand": "first", "brand": "last"}': "last",
        ' \n{"brand": "padded"}\t ': "padded",
        json.dumps({"brand": "long" * 50_000}): "long" * 50_000,
    }
    parsed_df = scoring.parse_payloads(create_df(spark, LOG, records(brands)))
    assert collect_in_offset_order(parsed_df, "json_malformed", "brand") == [
        (False, brand) for brand in brands.values()
    ]


def test_payload_is_malformed_unless_single_object_with_known_field(spark):
    valid_json = '{"brand": "x"}'
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        "[]",
        '{"Brand": "x"}',
        '{"brand": null}',
        "{'brand': 'x'}",
    ]
    payloads += [
        f"[{valid_json}]",
        f"{valid_json},{valid_json}",
        f"{valid_json}{valid_json}",
        f"{valid_json} x",
        f"{valid_json},",
        valid_json[:-1],
    ]
    payloads += [
        '{"brand": "x", "price": NaN}',
        '{"brand": "x", "price": 01}',
        valid_json + '],"closed":true}',
    ]
    parsed_df = scoring.parse_payloads(create_df(spark, LOG, records(payloads)))
    assert collect_in_offset_order(
        parsed_df, "raw_value", "json_malformed", "brand"
    ) == [(payload, True, None) for payload in payloads]


def test_rejects_payloads_that_escape_the_json_wrapper(spark):
    valid_json = json.dumps(event())
    payloads = [
        f'{valid_json}],"x":[1',
        f'],"payloads":[{valid_json}',
        f'{valid_json},{{"seal":true}}]}}',
        '{"brand":"\\q,' + valid_json[1:],
    ]
    assert collect_in_offset_order(
        score_payloads(spark, payloads), "reject_reason"
    ) == [("malformed_json",)] * len(payloads)


def test_each_validation_rule_sets_its_reject_reason(spark):
    cases = [
        ("oops", "malformed_json"),
        (event(event_time="yesterday"), "invalid_timestamp"),
        (event(event_time=None), "invalid_timestamp"),
        (event(event_type="wish"), "invalid_event_type"),
        (event(event_type=None), "invalid_event_type"),
        (event(product_id=" "), "missing_product_id"),
        (event(product_id="12.0"), "invalid_product_id"),
        (event(user_id=""), "missing_user_id"),
        (event(user_id="guest"), "invalid_user_id"),
        (event(category_id="n/a"), "invalid_category_id"),
        *(
            (event(price=price), "invalid_price")
            for price in ("free", "NaN", "Infinity", "-Infinity", "99999999.995")
        ),
        (event(price="-0.001"), "negative_price"),
        (event(event_type="purchase", price=None), "missing_price_on_purchase"),
        (
            event(
                event_type=" PURCHASE ",
                price="-0",
                user_id="-1",
                product_id="0",
                category_id=None,
            ),
            None,
        ),
        (event(price="99999999.994", event_time="1500-01-01 00:00:00"), None),
    ]
    payloads, reasons = zip(*cases, strict=True)
    assert collect_in_offset_order(
        score_payloads(spark, payloads), "reject_reason"
    ) == [(reason,) for reason in reasons]
    assert set(reasons) == {*scoring.REJECT_RULES, None}


def test_reject_reason_comes_from_first_failed_rule(spark):
    fields = [
        "event_time",
        "event_type",
        "product_id",
        "user_id",
        "category_id",
        "price",
    ]
    payloads = [
        event(**dict.fromkeys(fields[first_invalid:], "?"))
        for first_invalid in range(len(fields))
    ]
    reasons = [("invalid_timestamp",), *((f"invalid_{field}",) for field in fields[1:])]
    assert (
        collect_in_offset_order(score_payloads(spark, payloads), "reject_reason")
        == reasons
    )


def test_valid_record_is_normalized_to_fact_row(spark):
    payload = event(
        event_time=" 2019-10-06 23:59:59 UTC",
        event_type="Cart",
        category_code="Home.ÉCLAIRAGE.lamp",
        brand=" LUMO",
        price="1.005",
        user_session=" Abc ",
    )
    assert collect_single_row(
        scoring.valid_events(score_payloads(spark, [payload]))
    ) == {
        "event_time": datetime(2019, 10, 6, 23, 59, 59, tzinfo=UTC),
        "event_date": date(2019, 10, 6),
        "event_hour": datetime(2019, 10, 6, 23, tzinfo=UTC),
        "hour_of_day": 23,
        "day_of_week": 7,
        "event_type": "cart",
        "product_id": 11,
        "category_id": 22,
        "category_code": "home.éclairage.lamp",
        "primary_category": "home",
        "sub_category": "éclairage",
        "category_depth": 3,
        "brand": "lumo",
        "price": Decimal("1.01"),
        "user_id": 1,
        "user_session": "Abc",
        "dq_flags": [],
        "kafka_partition": 0,
        "kafka_offset": 0,
    }


def test_missing_values_are_flagged_before_defaults_are_applied(spark):
    sparse_event = event(
        category_id=None, category_code="", brand=" ", price=None, user_session=None
    )
    events_df = scoring.valid_events(
        score_payloads(spark, [sparse_event, event(price="0e5"), event(price="0.004")])
    )
    missing_flags = [
        "missing_user_session",
        "missing_brand",
        "missing_category_code",
        "missing_price",
    ]
    assert collect_in_offset_order(events_df, "dq_flags", "price") == [
        (missing_flags, 0),
        (["zero_price"], 0),
        ([], 0),
    ]
    assert collect_in_offset_order(
        events_df, "category_id", "category_code", "brand", "user_session"
    )[0] == (0, "", "unknown", "")


def test_empty_category_levels_count_toward_depth(spark):
    levels_by_code = {
        None: ("unknown", "unknown", 0),
        "a": ("a", "unknown", 1),
        "a..c": ("a", "", 3),
        ".": ("", "", 2),
    }
    events_df = scoring.valid_events(
        score_payloads(spark, [event(category_code=code) for code in levels_by_code])
    )
    assert collect_in_offset_order(
        events_df, "primary_category", "sub_category", "category_depth"
    ) == list(levels_by_code.values())


def test_every_record_is_valid_or_quarantined_with_raw_payload(spark):
    scored_df = score_payloads(spark, [event(), None, " not json ", event()])
    assert collect_sorted_tuples(scoring.valid_events(scored_df), "kafka_offset") == [
        (0,),
        (3,),
    ]
    assert collect_sorted_tuples(
        scoring.rejected_records(scored_df, START), "kafka_offset", "raw_value"
    ) == [(1, None), (2, " not json ")]
