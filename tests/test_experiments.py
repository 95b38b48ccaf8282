import hashlib
import math
from collections import Counter
from statistics import mean, variance

import pytest
from pyspark.sql import functions as F

from tests.support import day, create_df, make_hit, create_raw_df, rows
from varve.operators.experiments import (
    Cell,
    Experiment,
    assign_cells,
    compare_means,
    compare_rates,
    compute_exposure_outcomes,
)
from varve.operators.profit import (
    build_ledger,
    compute_period_profit,
    compute_user_profit,
)

EXPERIMENT = Experiment("trial")


def test_assigns_buckets_by_md5_hash_and_cells_by_weight(spark):
    experiment = Experiment("größe", (Cell("old", 8), Cell("new"), Cell("newer")))
    assignments = rows(assign_cells(spark.range(-2000, 2000), experiment, "id"))
    for unit, bucket, cell in assignments:
        assert (
            bucket
            == int(hashlib.md5(f"größe:{unit}".encode()).hexdigest()[:8], 16) % 10_000
        )
        assert cell == ("old" if bucket < 8000 else "new" if bucket < 9000 else "newer")
    assert Counter(cell for *_, cell in assignments)["old"] == pytest.approx(
        3200, abs=100
    )


@pytest.mark.parametrize(
    "cells",
    [
        (Cell("a"),),
        (Cell("a"), Cell("a")),
        (Cell("a"), Cell("b", 0)),
        (Cell("a"), Cell("b", 1, {"x": "y"})),
    ],
)
def test_experiment_rejects_invalid_cells(cells):
    with pytest.raises(ValueError):
        Experiment("trial", cells)


def test_conversion_requires_goal_at_or_after_first_exposure(spark):
    visits = [make_hit(user, 1, 10, url="/seen") for user in (1, 2, 3)] + [
        make_hit(1, 1, 99, url="/seen")
    ]
    visits += [
        make_hit(1, 1, 10, url="/goal"),
        make_hit(2, 1, 9, url="/goal"),
        make_hit(4, 1, 10, url="/goal"),
    ]
    page = F.col("url")
    outcomes = compute_exposure_outcomes(
        create_raw_df(spark, "web_events", visits), page == "/seen", page == "/goal"
    )
    assert rows(outcomes, "user_id", "converted") == [(1, True), (2, False), (3, False)]


@pytest.mark.parametrize(
    ("control", "test", "lift", "z_score"),
    [
        ([1, 0, 0, 0], [1, 1, 1, 0], 2, 0.5 / math.sqrt(0.25 * 0.5)),
        ([0, 0], [1, 0], None, 0.5 / math.sqrt(0.25 * 0.75)),
        ([1], [1], 0, None),
        ([], [1, 0], None, None),
    ],
)
def test_lift_and_z_score_are_null_when_undefined(spark, control, test, lift, z_score):
    units = [("control", bool(flag)) for flag in control] + [
        ("test", bool(flag)) for flag in test
    ]
    *control_rows, treatment_row = rows(
        compare_rates(
            create_df(spark, "cell string, converted boolean", units), EXPERIMENT
        )
    )
    assert treatment_row[-2:] == pytest.approx((lift, z_score))
    assert [row[-2:] for row in control_rows] == [(None, None)] * bool(control)


def test_computes_welch_t_for_each_treatment_cell(spark):
    samples = {"a": [1.0, 2.0, 6.0], "b": [4.0, 4.5, 9.0, 12.0], "c": [5.0], "d": []}
    units = create_df(
        spark,
        "cell string, spend double",
        [(cell, x) for cell, xs in samples.items() for x in xs],
    )
    comparison = compare_means(
        units, Experiment("trial", tuple(map(Cell, samples))), ["spend"]
    )
    difference = mean(samples["b"]) - 3
    assert rows(comparison, "cell", "test_users", "difference", "welch_t") == [
        (
            "b",
            4,
            difference,
            pytest.approx(difference / math.sqrt(7 / 3 + variance(samples["b"]) / 4)),
        ),
        ("c", 1, 2, None),
        ("d", 0, None, None),
    ]


def test_welch_t_is_null_when_both_cells_have_zero_variance(spark):
    units = spark.range(0, 49 * 8, numPartitions=4).selectExpr(
        "if(id % 2 = 0, 'control', 'test') AS cell", "if(id % 2 = 0, 1D, 0.1D) AS spend"
    )
    assert rows(compare_means(units, EXPERIMENT, ["spend"]), "welch_t") == [(None,)]


def test_profit_deduplicates_events_uses_effective_rates_and_reconciles_across_grains(
    spark,
):
    def make_event(event_id, day_number, user, event_type, value):
        return (
            event_id,
            day_number and make_hit(user, day_number)["event_time"],
            user,
            event_type,
            value,
        )

    events = [make_event(1, 1, 7, "purchase", 100.0)] * 2 + [
        make_event(2, 1, 7, "signup", 55.0),
        make_event(3, 33, 8, "purchase", None),
        make_event(4, None, None, "purchase", 10.0),
    ]
    rates = [
        (1, "purchase", day(1), 9, 0.9),
        (2, "purchase", day(1), 1.25, 0.5),
        (3, "signup", day(0), 2.25, None),
    ]
    rates += [
        (4, "purchase", day(33), 1.5, 0.1),
        (5, "purchase", day(34), 7, 0),
        (6, "Signup", day(1), 8, 0),
    ]
    ledger = build_ledger(
        create_raw_df(spark, "events", events),
        create_raw_df(spark, "event_costs", rates),
    )
    assert rows(compute_user_profit(ledger)) == [
        (7, 1, 0, 100, 53.5, 46.5),
        (8, 1, 0, 0, 1.5, -1.5),
    ]
    assert rows(ledger.filter("is_unpriced"), "revenue", "cost") == [(10, 0)]
    period_profit = compute_period_profit(ledger)
    assert rows(
        period_profit.filter("grain = 'month'"),
        "period_start",
        "profit",
        "margin",
        "profit_change",
    ) == [
        (day(1), 46.5, 0.465, None),
        (day(32), -1.5, None, -48),
        (None, 10, 1, None),
    ]
    assert [
        total for _, total in rows(period_profit.groupBy("grain").sum("profit"))
    ] == [55] * 3
