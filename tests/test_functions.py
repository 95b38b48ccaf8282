from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import day, create_df, rows
from varve.functions.arrays import (
    array_to_csv,
    extend,
    first_non_null_position,
    set_array_element,
)
from varve.functions.bitmaps import format_bitmap, count_active_days, dates_to_bitmap
from varve.functions.classify import classify_patterns, classify_tiers
from varve.functions.objects import to_json_object, parse_json_object
from varve.functions.text import (
    is_in_domain,
    ipv4_to_long,
    parse_number_before,
    upper_unicode,
)
from varve.functions.times import (
    format_utc,
    parse_utc,
    period_spine,
    ntz_to_unix_micros,
    week_start,
)
from varve.session import session_settings


@pytest.fixture
def x(spark):
    return F.col("x")


def assert_expression_results(spark, data_type, expression, cases):
    """Assert that an expression over column ``x`` returns the expected value for each input."""
    input_df = create_df(
        spark,
        f"id int, x {data_type}",
        [(index, value) for index, (value, _) in enumerate(cases)],
    )
    assert [
        (cases[index][0], actual) for index, actual in rows(input_df, "id", expression)
    ] == cases


def test_tier_thresholds_are_exclusive(spark, x):
    cases = [
        (20.5, "star"),
        (20.0, "good"),
        (15.0, "average"),
        (10.0, "bad"),
        (0.0, "bad"),
        (None, "bad"),
    ]
    assert_expression_results(spark, "double", classify_tiers(x, (20, 15, 10)), cases)


@pytest.mark.parametrize("cuts", [(10, 15, 20), (20, 15)])
def test_classify_tiers_rejects_invalid_thresholds(spark, x, cuts):
    with pytest.raises(ValueError):
        classify_tiers(x, cuts)


def test_classify_patterns_uses_first_match_and_preserves_unmatched_values(spark, x):
    rules = [("%news%", "News"), ("%t.co%", "Short")]
    cases = [
        ("news.t.co", "News"),
        ("chat.com", "Short"),
        ("NEWS", "NEWS"),
        ("", ""),
        (None, None),
    ]
    assert_expression_results(spark, "string", classify_patterns(x, rules), cases)


def test_bitmap_excludes_snapshot_date_and_dates_older_than_31_days(spark, x):
    cases = [
        ([], 0),
        ([day(31)], 0),
        ([day(32)], 0),
        ([day(30)], 2**31),
        ([day(0)], 2),
        ([day(-1)], 0),
    ]
    assert_expression_results(
        spark, "array<date>", dates_to_bitmap(x, F.lit(day(31))), cases
    )


def test_bitmap_can_include_snapshot_date(spark, x):
    bit_string = format_bitmap(dates_to_bitmap(x, F.lit(day(31)), include_as_of=True))
    assert_expression_results(
        spark,
        "array<date>",
        bit_string,
        [([day(-1), day(0), day(31), day(31)], "1" + "0" * 30 + "1")],
    )


def test_week_bitmasks_split_between_days_seven_and_eight(spark, x):
    active_day_counts = F.array(
        count_active_days(x, 7), count_active_days(x, 7, skip=7), count_active_days(x)
    )
    cases = [(0xFE000000, [7, 0, 7]), (0x01FC0000, [0, 7, 7]), (0x0003FFFF, [0, 0, 18])]
    assert_expression_results(spark, "bigint", active_day_counts, cases)


def test_array_helpers_treat_null_as_empty(spark, x):
    assert_expression_results(
        spark,
        "array<int>",
        extend(x, F.array(F.lit(9))),
        [([1], [1, 9]), ([], [9]), (None, [9])],
    )
    updated_array = set_array_element(x, 3, F.lit(9), length=4, fill=0)
    cases = [(None, [0, 0, 9, 0]), ([1], [1, 0, 9, 0]), ([1, 2, 3, 4], [1, 2, 9, 4])]
    assert_expression_results(spark, "array<int>", updated_array, cases)
    assert_expression_results(
        spark,
        "array<int>",
        first_non_null_position(x),
        [([None, 0], 2), ([None], None), ([], None)],
    )
    assert_expression_results(
        spark,
        "array<int>",
        array_to_csv(x),
        [([None, 3, None], "null,3,null"), ([], "")],
    )


def test_period_spine_is_inclusive_and_empty_for_reversed_bounds(spark):
    bounds = create_df(spark, "first int, last int", [(1, 5), (7, 7), (9, 8)])
    assert rows(bounds, period_spine(F.col("first"), F.col("last"), step=2)) == [
        (1,),
        (3,),
        (5,),
        (7,),
    ]


def test_weeks_start_on_monday(spark, x):
    assert_expression_results(
        spark,
        "date",
        week_start(x),
        [(day(5), day(-1)), (day(6), day(6)), (day(12), day(6))],
    )


def test_parse_utc_accepts_only_valid_timestamps_in_exact_format(spark, x):
    # Synthetic malformed timestamps.
    malformed = [
        "2023-02-29T08:05:09.123Z",
        "2023-03-31T24:00:00.000Z",
        "2023-03-31T08:05:60.000Z",
        "2023-03-31T08:05:09Z",
        "2023-03-31 08:05:09.123Z",
        "2023-03-31T08:05:09.123Z\n",
        "2023-03-31T08:05:09.123+00:00",
        "1680267065731",
        "",
        None,
    ]
    cases = [("2024-02-29T23:59:59.999Z", datetime(2024, 2, 29, 23, 59, 59, 999000))]
    assert_expression_results(
        spark, "string", parse_utc(x), cases + [(text, None) for text in malformed]
    )


def test_utc_helpers_ignore_session_time_zone(spark, x):
    # In this time zone, the first timestamp falls in the DST gap and the second in the DST overlap.
    timestamps = ["2023-03-12T02:30:00.001Z", "2023-11-05T09:30:00.000Z"]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert_expression_results(
            spark,
            "string",
            format_utc(parse_utc(x)),
            [(text, text) for text in timestamps],
        )
        cases = [
            (datetime(2023, 3, 12, 2, 30, 0, 1), 1678588200_000001),
            (datetime(1969, 12, 31, 23, 59), -60_000000),
        ]
        assert_expression_results(spark, "timestamp_ntz", ntz_to_unix_micros(x), cases)


def test_ipv4_to_long_accepts_only_canonical_addresses(spark, x):
    malformed = [
        "1.2.3",
        "1.300.1.1",
        "01.2.3.4",
        " 1.2.3.4",
        "1.2.3.4\n",
        "1.2.3.4:443",
        "::1",
        "",
        None,
    ]
    cases = [("0.0.0.0", 0), ("10.0.1.2", 167772418), ("255.255.255.255", 2**32 - 1)]
    assert_expression_results(
        spark, "string", ipv4_to_long(x), cases + [(text, None) for text in malformed]
    )


def test_text_helpers(spark, x):
    assert_expression_results(
        spark,
        "string",
        upper_unicode(x),
        [("Straße ﬁn é", "STRASSE FIN É"), (None, None)],
    )
    minute_cases = [
        ("34:12", 34),
        ("34", 34),
        ("34.500000:12", 34.5),
        ("-3", None),
        ("3.", None),
        (":1", None),
    ]
    assert_expression_results(
        spark, "string", parse_number_before(x, ":"), minute_cases
    )
    host_cases = [
        ("a.example", True),
        ("x.y.a.example", True),
        ("nota.example", False),
        ("A.example", False),
    ]
    assert_expression_results(spark, "string", is_in_domain(x, "a.example"), host_cases)


def test_to_json_object_preserves_types_and_null_fields(spark):
    df = create_df(
        spark, "n bigint, s string, gone string", [(2**62, 'say "hi"', None)]
    )
    assert rows(df, to_json_object("n", "s", "gone")) == [
        (f'{{"n":{2**62},"s":"say \\"hi\\"","gone":null}}',)
    ]


def test_parse_json_object_requires_exactly_one_complete_object(spark, x):
    # Synthetic inputs that are not a single valid JSON object.
    malformed = [
        '{"a":"x"',
        '{"a":"x"} trailing',
        '{"a":"x"}{"a":"y"}',
        '{"a":"x"},{"a":"y"}',
        '{"a":"x"}]}',
        '[{"a":"x"}]',
        "{'a':'x'}",
        '{"a":"\\u00","b":"y"}',
        '{"a":NaN}',
        "null",
        "7",
        "",
        None,
    ]
    cases = [
        (' {"a":"x","extra":{"b":[1]}}\n', {"a": "x"}),
        ('{"a":7}', {"a": "7"}),
        ('{"A":"x"}', {"a": None}),
        *[
            (f'{{"b":"\\":1","a": {number} }}', {"a": number})
            for number in ("1.50", "1e3", "-0", f"{'9' * 20}.123")
        ],
        ('{"a":"1.50 \\"x\\": 2","b":1.0}', {"a": '1.50 "x": 2'}),
        ('{"b":-1,"a":false}', {"a": "false"}),
        ('{"a":{"b":[1]},"c":1}', {"a": '{"b":[1]}'}),
    ]
    malformed += [
        '{"a":"x"}],"closed":true}',
        '{"a":"x"}],"x":[1',
        '{"a":"x"},{}]}',
        '{1:2,"a":3}',
        '{"a":01}',
    ]
    assert_expression_results(
        spark,
        "string",
        parse_json_object(x, ["a"]),
        cases + [(text, None) for text in malformed],
    )
