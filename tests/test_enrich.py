import json
import random
from ipaddress import IPv4Address
from uuid import uuid4

import pytest

from tests.support import create_df, create_raw_df, rows
from varve.operators.enrich import (
    enrich_with_udf,
    extract_json_fields,
    explode_json_fields,
    register_scalar_udf,
)
from varve.operators.geo import geolocate


def test_geolocate_picks_highest_start_among_overlapping_ranges(spark):
    rng, base = random.Random(11), 2**31 - 20_000
    starts = rng.sample(range(base, base + 40_000), 40)
    ranges = [
        (start, start + rng.choice([0, 3, 500, 9000]), "XA", None, str(start))
        for start in starts
    ]
    ranges += [
        (0, 0, None, None, "first"),
        (2**32 - 2, 2**40, "XB", "R", "last"),
        (9, 5, "XC", "R", "empty"),
    ]
    boundaries = {
        bound + offset
        for ip_from, ip_to, *_ in ranges
        for bound in (ip_from, ip_to)
        for offset in (-1, 0, 1)
    }
    ip_numbers = sorted(
        n for n in boundaries | set(range(base, base + 50_000, 97)) if 0 <= n < 2**32
    )
    addresses_df = create_df(
        spark, "n bigint, ip string", [(n, str(IPv4Address(n))) for n in ip_numbers]
    )

    def get_expected_city(ip_number):
        return max(
            (
                ip_range
                for ip_range in ranges
                if ip_range[0] <= ip_number <= ip_range[1]
            ),
            default=[None],
        )[-1]

    geolocated_df = geolocate(addresses_df, create_raw_df(spark, "ip_ranges", ranges))
    assert rows(geolocated_df, "n", "city") == [
        (n, get_expected_city(n)) for n in ip_numbers
    ]


def test_geolocate_returns_one_row_per_ip_with_many_wide_nested_ranges(spark):
    ranges_df = create_raw_df(
        spark,
        "ip_ranges",
        [(start, 2**27 - start, "XA", "R", str(start)) for start in range(300)],
    )
    ip_numbers = [5, 2**22 - 1, 2**22, 2**27 - 7, 2**27 + 1]
    addresses_df = create_df(
        spark, "n bigint, ip string", [(n, str(IPv4Address(n))) for n in ip_numbers]
    )
    assert rows(geolocate(addresses_df, ranges_df), "n", "city") == list(
        zip(ip_numbers, ["5", "299", "299", "7", None])
    )


def test_geodata_uses_empty_string_for_null_fields_and_empty_object_for_unmatched_ips(
    spark, as_if_large
):
    ranges_df = create_raw_df(spark, "ip_ranges", [(1, 1, "XA", None, 'Port "Nine"')])
    addresses_df = create_df(
        spark, "ip string", [("0.0.0.1",), ("0.0.0.2",), ("::1",), (None,)]
    )
    locations = [
        json.loads(geodata)
        for _, geodata in rows(geolocate(addresses_df, ranges_df), "ip", "geodata")
    ]
    assert locations == [
        {"country": "XA", "state": "", "city": 'Port "Nine"'},
        {},
        {},
        {},
    ]


def test_extract_json_fields_falls_back_to_default(spark):
    json_df = create_df(
        spark,
        "id int, h string",
        enumerate(['{"a-b":"x"}', '{"a-b":null}', '{"a-b":"x"', None]),
    )
    assert rows(
        extract_json_fields(json_df, "h", {"a-b": "ab"}, default="?").drop("h")
    ) == [
        (0, "x", True),
        (1, "?", True),
        (2, "?", False),
        (3, "?", False),
    ]


def test_explode_json_fields_reports_json_types(spark):
    json_text = json.dumps(
        {"a": "7", "b": 2**62, "c": None, "d": "null", "e": True, "f": [1], "g": ""}
    )
    assert rows(
        explode_json_fields(create_df(spark, "bag string", [(json_text,)]), "bag")
    ) == [
        ("a", "string", "7"),
        ("b", "number", str(2**62)),
        ("c", "null", None),
        ("d", "string", "null"),
        ("e", "boolean", "true"),
        ("f", "array", "[1]"),
        ("g", "string", ""),
    ]


@pytest.mark.parametrize("once_per_value", [False, True])
def test_udf_receives_nulls_and_full_precision_integers(spark, once_per_value):
    register_scalar_udf(
        spark, "successor", lambda n: -1 if n is None else n + 1, "bigint"
    )
    numbers_df = create_df(spark, "n bigint", [(2**62,), (2**62,), (None,)])
    enriched_df = enrich_with_udf(numbers_df, "n", "successor", "next", once_per_value)
    assert rows(enriched_df) == [(2**62, 2**62 + 1), (2**62, 2**62 + 1), (None, -1)]
    assert rows(spark.sql("SELECT successor(1L)")) == [(2,)]


def test_nondeterministic_udf_is_evaluated_once_per_distinct_value(spark):
    register_scalar_udf(spark, "fresh_token", lambda _: uuid4().hex, "string")
    keys_df = spark.range(0, 100, numPartitions=4).selectExpr("id % 3 AS key")
    enriched_df = enrich_with_udf(
        keys_df, "key", "fresh_token", "token", once_per_value=True
    )
    assert (enriched_df.count(), enriched_df.distinct().count()) == (100, 3)
