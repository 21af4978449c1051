"""Test the money, text and date helpers against exact Python reference results."""

import json
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatsweep.functions.dates import add_months, past_month_ends, utc_date, utc_hour
from seatsweep.functions.money import cost_of_seats
from seatsweep.functions.text import json_fields, loose_form, pad_right, parse_as
from seatsweep.schema import COST, DATE, INT, TIME
from tests.builders import make_df, utc, values

costs = st.decimals("-99999999.99", "99999999.99", places=2)
divisors = st.integers(-8, 8) | st.integers(-(2**31), 2**31 - 1)


def apply_to_texts(spark, column_fn, texts):
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(values(df.select("text", column_fn(F.col("text")).alias("result"))))


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(costs, st.integers(0, 10**9), divisors), min_size=30, max_size=60
    )
)
@example([(Decimal("0.01"), 2**30 - 1, 2**31 - 1), (Decimal("-100.01"), 3, 6)])
def test_cost_of_seats_is_exact_to_the_cent(spark, subscriptions):
    df = make_df(
        spark,
        "monthly_cost decimal(10,2), seats bigint, seats_purchased int",
        subscriptions,
    )
    expected = [
        (
            (cost * seats / purchased).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if purchased
            else None
        )
        for cost, seats, purchased in subscriptions
    ]
    assert [
        row[0] for row in df.select(cost_of_seats(F.col("seats"))).collect()
    ] == expected


ACCEPTED_TEXT = {
    DATE: {"2024-02-29": date(2024, 2, 29)},
    TIME: {"2024-03-10 02:30:00": utc("2024-03-10 02:30")},
    INT: {"-2147483648": -(2**31), "007": 7},
    COST: {"-1.005": "-1.01", "0." + "4" * 60: "0.44"},
}
REJECTED_TEXT = {
    DATE: ["2023-02-29", "2024-2-9", "2024-02-29\n", "2024"],
    TIME: ["2024-03-10", "2024-03-10 2:30:00"],
    INT: ["2147483648", "+1", " 1", "1.0", "٣", ""],
    COST: ["99999999.995", "1e2", "5.", "9" * 60],
}


@pytest.mark.parametrize("dtype", ACCEPTED_TEXT, ids=str)
def test_parse_as_requires_exact_format(spark, dtype):
    expected = ACCEPTED_TEXT[dtype] | dict.fromkeys(REJECTED_TEXT[dtype])
    assert (
        apply_to_texts(spark, lambda text: parse_as(text, dtype), expected) == expected
    )


def test_json_fields_preserves_value_text(spark):
    expected = {
        ' {"a": null, "b": ""}\n': [("a", None), ("b", "")],
        '{"a": 12345678.50, "b": true}': [("a", "12345678.50"), ("b", "true")],
        r'{"a": "x\": 1,", "b": 1e2}': [("a", 'x": 1,'), ("b", "1e2")],
        '{"a": {"b":2}}': [("a", '{"b":2}')],
        "{}": [],
    }
    assert apply_to_texts(spark, json_fields, expected) == expected


def test_json_fields_returns_null_unless_input_is_single_object(spark):
    # Synthetic payloads that are intentionally invalid.
    invalid_payloads = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": "b"} x',
        "{},{}",
        "{},{}]",
        "{'a': 1}",
        '{"a": 01}',
    ]
    invalid_payloads += ['{"a":"x"},{}] }', '{"a":1},{"b":null}]}']
    assert apply_to_texts(spark, json_fields, invalid_payloads) == dict.fromkeys(
        invalid_payloads
    )


json_objects = st.dictionaries(st.text('ab"\\}]é'), st.none() | st.text('x",:1\n')).map(
    json.dumps
)
json_fragments = st.sampled_from(
    ["{}", ",{}]", ",", "[", "]", "{", "}", " ", '"', ":", "null"]
)


@settings(deadline=None, max_examples=10)
@given(
    st.lists(
        st.lists(json_objects | json_fragments, max_size=3).map("".join), min_size=20
    )
)
def test_json_fields_matches_python_parser(spark, texts):
    def parse_fields(text):
        try:
            parsed = json.loads(text)
        except ValueError:
            return None
        return list(parsed.items()) if isinstance(parsed, dict) else None

    assert apply_to_texts(spark, json_fields, texts) == {
        text: parse_fields(text) for text in texts
    }


def test_normalization_ignores_only_case_and_accents(spark):
    equivalent = ["café", "cafe\u0301", "CAFE", "Çafè"]
    different = ["cafe ", "ca-fe", "cafø", "cafo"]
    normalized = apply_to_texts(spark, loose_form, equivalent + different)
    assert len({normalized[text] for text in equivalent}) == 1
    assert len(set(normalized.values())) == 1 + len(different)


def test_padding_counts_characters_and_never_truncates(spark):
    expected = {"😀": "😀  ", "": "   ", "longer": "longer"}
    assert apply_to_texts(spark, lambda _: pad_right("text", 3), expected) == expected


def test_date_and_hour_truncation_use_utc(spark):
    df = make_df(
        spark, "at timestamp", [("2024-07-01 00:00",), ("1969-12-31 23:59:59.999999",)]
    )
    assert values(df.select(utc_date("at"), utc_hour("at"))) == [
        (date(2024, 7, 1), utc("2024-07-01 00:00")),
        (date(1969, 12, 31), utc("1969-12-31 23:00")),
    ]


def test_month_arithmetic():
    assert add_months(date(2024, 8, 31), -6) == date(2024, 2, 29)
    assert past_month_ends(date(2024, 2, 28), 2) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
    ]
    assert past_month_ends(date(2024, 2, 29), 1) == [date(2024, 2, 29)]
