"""Tests for column expressions, using Python's parsing and formatting as the reference."""

import json
import math
import struct
import unicodedata
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, transform

from seriesmill.functions import dates, ids, numbers, text, vectors
from seriesmill.functions.json import Json, parsed_body, with_parsed_body
from seriesmill.functions.json_shapes import TEXT, Shape
from tests.awkward import EDGE_CASE_DATES, EDGE_CASE_DOUBLES, RAW_SERIES_IDS
from tests.support import make_df, collect_tuples

batch_settings = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, values, data_type="string") -> list:
    df = make_df(spark, f"place int, item {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(
            collect_tuples(df.select("place", expression(col("item"))))
        )
    ]


def sample_doubles() -> list[float]:
    rng = Random(1)
    from_random_bits = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    computed = [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 20) for _ in range(3000)]
    from_literals = [
        float(f"{rng.randint(-99999, 99999)}e{rng.randint(-9, 25)}")
        for _ in range(3000)
    ]
    powers_of_two = [2.0**exponent for exponent in range(-1074, 1024)]
    return [
        *EDGE_CASE_DOUBLES,
        -0.0,
        1e23,
        1.7976931348623157e308,
        *powers_of_two,
        *from_random_bits,
        *computed,
        *from_literals,
    ]


def test_exact_text_returns_shortest_round_trip_repr(spark):
    values = sample_doubles()
    expected = [
        repr(value) if value is not None and math.isfinite(value) else None
        for value in values
    ]
    assert evaluate(spark, numbers.exact_text, values, "double") == expected


def test_display_text_rounds_shortest_repr_half_away_from_zero(spark):
    def format_expected(value):
        if value is None or not math.isfinite(value):
            return None
        rounded = Decimal(repr(value)).quantize(
            Decimal("0.001"), context=Context(400, ROUND_HALF_UP)
        )
        return f"{rounded:,f}".rstrip("0").rstrip(".") if rounded else "0"

    values = sample_doubles()
    assert evaluate(spark, numbers.display_text, values, "double") == [
        format_expected(value) for value in values
    ]


def test_decimal_number_accepts_only_finite_ascii_literals(spark):
    valid = {
        "25000.0": 25000.0,
        "5.": 5.0,
        ".5": 0.5,
        "+7": 7.0,
        "\x0b-1E3\x0c": -1000.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        ".",
        "-",
        "e5",
        "1e",
        "NaN",
        "inf",
        "1e999",
        "9" * 400,
        "12d",
        "0x1p3",
        "1_0",
    ]
    invalid += ["١", "\xa01", "\x001"]
    assert evaluate(spark, numbers.decimal_number, [*valid, *invalid]) == [
        *valid.values()
    ] + [None] * len(invalid)


def test_real_date_accepts_only_complete_calendar_dates(spark):
    valid_dates = [
        date(1, 1, 1),
        date(1582, 10, 10),
        date(2024, 2, 29),
        date(9999, 12, 31),
    ]
    assert evaluate(
        spark, dates.real_date, [*map(str, valid_dates), *EDGE_CASE_DATES]
    ) == valid_dates + [None] * len(EDGE_CASE_DATES)


def test_micros_between_is_unaffected_by_dst_transition(spark):
    before = dates.utc_timestamp_literal(
        datetime(2025, 3, 9, 2, 30, tzinfo=timezone(timedelta(hours=1)))
    )
    after = dates.utc_timestamp_literal(datetime(2025, 3, 9, 3, 30, 0, 1))
    assert (
        spark.range(1).select(dates.micros_between(before, after)).first()[0]
        == 7_200_000_001
    )


@batch_settings
@given(st.lists(st.text("aZ9_- \t\n\xa0\x85\x1fß²é.物📈", max_size=4), min_size=50))
def test_id_validation_rules(spark, raw_ids):
    def get_rejection_reason(series_id):
        if not series_id:
            return "missing" if series_id is None else "empty"
        if len(series_id) > 100:
            return "too_long"
        if series_id.isspace() and "\x1f" not in series_id:
            return "blank"
        categories = {
            unicodedata.category(character)[0]
            for character in series_id
            if character not in "_-"
        }
        return None if categories and categories <= {"L", "N"} else "bad_characters"

    raw_ids = raw_ids + RAW_SERIES_IDS
    assert evaluate(spark, ids.id_rejection, raw_ids) == [
        get_rejection_reason(series_id) for series_id in raw_ids
    ]
    assert [bool(valid) for valid in evaluate(spark, ids.is_valid_id, raw_ids)] == [
        not get_rejection_reason(raw_id) for raw_id in raw_ids
    ]


def test_normalized_id_trims_only_outer_whitespace_and_is_idempotent(spark):
    cases = {
        "\ufeff\t straße \u3000\n": "STRASSE",
        " a \t b ": "A \t B",
        "\u200bi\x85": "\u200bI\x85",
        " \n": "",
    }
    assert (
        evaluate(spark, ids.normalized_id, [*cases, *cases.values()])
        == [*cases.values()] * 2
    )


def test_redacted_masks_every_api_key(spark):
    # These API keys are dummy values.
    message = "GET /a?API_KEY=made-up_1&b=2 then api_key=madeup2' and api_key="
    assert evaluate(spark, text.redacted, [message]) == [
        "GET /a?API_KEY=***&b=2 then api_key=***' and api_key="
    ]


def test_standardized_is_numerically_stable_at_extreme_magnitudes(spark):
    inputs = [
        [scale * value for value in (-1.0, 0.0, 1.0)]
        for scale in (1e-300, 1.0, 1.7e308)
    ]
    *z_scores, constant_result = evaluate(
        spark, vectors.standardized, [*inputs, [2.0, 2.0]], "array<double>"
    )
    assert z_scores == [pytest.approx([-(1.5**0.5), 0, 1.5**0.5])] * 3
    assert constant_result == [None, None]


@pytest.mark.parametrize("second_key", ["a", "c"])
def test_json_parsing_is_strict(spark, second_key):
    def is_json(body: str) -> bool:
        try:
            json.loads(body, parse_constant=int)
        except ValueError:
            return False
        return True

    # Fuzz the parser with deliberately corrupted bodies.
    rng = Random(2)
    valid_body = (
        '{"a": [1, -2.5e3, "x\\n\\u00e9", null], "%s": {"b": true}}' % second_key
    )
    mutations = (
        (rng.randrange(len(valid_body) + 1), rng.randrange(3)) for _ in range(3000)
    )
    bodies = [
        valid_body[:offset]
        + rng.choice(["", *"{}[],:\"'\\ 0.e-\n/"])
        + valid_body[offset + skip :]
        for offset, skip in mutations
    ]
    bodies += [
        valid_body,
        f" {valid_body}\n",
        f"{valid_body} x",
        valid_body * 2,
        "1]",
        "1,2",
        "1,2]",
        "NaN",
        "",
        "\ufeff{}",
        "null",
        "01",
    ]
    parsed_df = with_parsed_body(make_df(spark, "body string", zip(bodies)), Shape())
    is_valid_by_body = dict(
        collect_tuples(parsed_df.select("body", ~parsed_body().is_absent()))
    )
    assert is_valid_by_body == {body: is_json(body) for body in bodies}


def test_json_distinguishes_missing_null_and_wrong_type_fields(spark):
    bodies_df = make_df(
        spark,
        "body string",
        [('{"null": null, "text": "1", "number": 1, "list": [0]}',)],
    )

    def inspect_field(key: str) -> tuple:
        parsed_df = with_parsed_body(
            bodies_df, Shape(members={key: Shape(text=True, size=True)})
        )
        field = parsed_body()[key]
        columns = (
            field.is_absent(),
            field.is_absent_or_null(),
            field.string(),
            field.length(),
        )
        return tuple(parsed_df.select(*columns).first())

    assert inspect_field("Text") == (True, True, None, None)
    assert inspect_field("null") == (False, True, None, None)
    assert inspect_field("text") == (False, False, "1", None)
    assert inspect_field("number") == (False, False, None, None)
    assert inspect_field("list") == (False, False, None, 1)


def test_fallback_json_parser_matches_jvm_parser(spark):
    scalars = "null true 0 -0 -0.0 -0e0 1.50 1E3 1e999 12345678901234567890 0.1234567890123456789012345".split()
    scalars += [r'"\ud800\u00e9\"}"', '" 5."', '""', "[]", "{}"]
    values = [
        *scalars,
        *(
            '[{"x": %s}, %s, {"X": 1}, {"\\u0078" : [%s]}]' % (scalar, scalar, scalar)
            for scalar in scalars
        ),
    ]
    fallback_cases = ["0", "7" * 1100, '0, "excuse": 0', "[" * 1100 + "]" * 1100]
    rows = [
        (value, '{"excuse": %s, "v" : %s }' % (fallback_case, value))
        for value in values
        for fallback_case in fallback_cases
    ]
    shape = Shape(
        size=True, members={"v": Shape(text=True, size=True, records={"x": TEXT})}
    )

    def inspect_node(node: Json):
        checks = (
            node.is_absent(),
            node.is_absent_or_null(),
            node.is_object(),
            node.is_list(),
        )
        return F.struct(*checks, node.string(), node.number())

    value = parsed_body()["v"]
    original_conf = spark.conf.getAll
    records = transform(
        value.records(),
        lambda record: F.struct(record.isNull(), inspect_node(Json(record["x"]))),
    )
    parse_result = F.struct(
        parsed_body().key_count(),
        inspect_node(value),
        value.length(),
        value.key_count(),
        records,
    )
    parsed_df = with_parsed_body(
        make_df(spark, "value string, body string", rows), shape
    ).where(parsed_body().is_object())
    assert collect_tuples(
        parsed_df.groupBy("value", parse_result.cast("string")).count().select("count")
    ) == [(4,)] * len(values)
    assert spark.conf.getAll == original_conf
