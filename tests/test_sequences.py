"""Compare the chunked sequence operators with plain Python, including a hot key that spans many chunks."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, rows
from varve.operators import sequences
from varve.operators.sequences import (
    find_max_rolling_sum,
    longest_streak,
    with_running_totals,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

RNG = random.Random(3)
SERIES = {
    "all zero": [0] * 5,
    "hot": RNG.choices([0, 1, 1, 1, 1, None], k=4000),
    "short": [1, None, 1],
    "unbroken": [1] * 1500,
    None: RNG.choices([0, 1], k=1500),
}


@pytest.fixture
def steps(spark):
    records = [
        (key, step, value)
        for key, values in SERIES.items()
        for step, value in enumerate(values)
    ]
    return create_df(
        spark,
        "key string, step int, value int",
        random.Random(4).sample(records, len(records)),
    )


def test_running_sums_carry_across_chunks(steps):
    totals_df = with_running_totals(
        steps, ["key"], ["step"], sums={"total": F.col("value")}
    )
    assert rows(totals_df, "key", "step", "total") == [
        (key, step, total)
        for key, values in SERIES.items()
        for step, total in enumerate(accumulate(value or 0 for value in values))
    ]


def test_global_running_max_gives_tied_rows_the_same_value(spark):
    values = random.Random(6).choices(range(10**6), k=3000)
    tied_df = create_df(
        spark,
        "step int, value int",
        [(index // 2, value) for index, value in enumerate(values)],
    )
    maxima = list(accumulate(values, max))
    assert rows(
        with_running_totals(tied_df, [], ["step"], maxima={"peak": F.col("value")}),
        "step",
        "peak",
    ) == [(index // 2, maxima[index | 1]) for index in range(len(values))]


@pytest.mark.parametrize("length", [1, 30, 90])
def test_max_rolling_sum_spans_block_boundaries(steps, monkeypatch, length):
    monkeypatch.setattr(sequences, "STRETCH_BLOCK_ROWS", 40)
    expected = []
    for key, values in SERIES.items():
        values = [value or 0 for value in values]
        rolling_sums = [
            sum(values[max(0, end + 1 - length) : end + 1])
            for end in range(len(values))
        ]
        expected.append(
            (
                key,
                len(values),
                sum(values),
                max(rolling_sums),
                rolling_sums.index(max(rolling_sums)),
            )
        )
    result_df = find_max_rolling_sum(steps, ["key"], ["step"], F.col("value"), length)
    assert (
        rows(result_df, "key", "num_rows", "total", "best", "best_end.step") == expected
    )


def test_longest_streak_picks_earliest_tie_and_ends_on_null(steps):
    expected = []
    for key, values in SERIES.items():
        runs = [
            list(run)
            for is_streak, run in groupby(range(len(values)), lambda step: values[step])
            if is_streak
        ]
        longest_run = max(runs, key=len, default=[])
        expected.append(
            (
                key,
                len(values),
                len(longest_run),
                min(longest_run, default=None),
                max(longest_run, default=None),
            )
        )
    result_df = longest_streak(steps, ["key"], ["step"], F.col("value") > 0)
    columns = (
        "key",
        "num_rows",
        "longest_streak",
        "streak_start.step",
        "streak_end.step",
    )
    assert rows(result_df, *columns) == expected
