"""Test sketch estimates against exact values and the return model against a holdout week."""

import random
from bisect import bisect_left, bisect_right
from datetime import date
from itertools import product
from statistics import mean, pvariance

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    day,
    create_df,
    make_hit,
    payload,
    create_raw_df,
    rows,
    run_sql,
    write_raw,
)
from varve.jobs.activity import USERS
from varve.jobs.hits import store_visitor_sketches
from varve.jobs.returns import score_returns, train_return_model
from varve.operators.datelists import datelist_backfill
from varve.operators.days import filter_date_range
from varve.operators.return_model import (
    fit_return_model,
    predict_returns,
    evaluate_predictions,
)
from varve.operators.sketches import (
    build_distinct_sketches,
    estimate_distinct_by_period,
)
from varve.plans.growth import user_return_model
from varve.plans.messages import SESSIONS_CTE, approx_session_quantiles
from varve.plans.site import approx_unique_visitors
from varve.sources.raw import read_raw

CUTOFF_DATE = date(2023, 3, 24)


def area_under_roc(scores, labels):
    positives = [score for score, label in zip(scores, labels) if label]
    negatives = [score for score, label in zip(scores, labels) if not label]
    return mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def test_visitor_estimates_are_close_to_exact_counts(spark, sample_dir):
    exact_sql = """
        WITH visits AS (FROM (SELECT host, user_id, event_time FROM web_events) WHERE COLUMNS(*) IS NOT NULL)
        SELECT host, 'day', event_time::DATE, count(DISTINCT user_id) FROM visits GROUP BY 1, 3
        UNION ALL SELECT host, 'month', date_trunc('month', event_time)::DATE, count(DISTINCT user_id)
            FROM visits GROUP BY 1, 3
        UNION ALL SELECT host, 'all', min(event_time)::DATE, count(DISTINCT user_id) FROM visits GROUP BY 1
    """
    expected = sorted(run_sql(sample_dir, exact_sql).fetchall())
    assert rows(approx_unique_visitors(spark, sample_dir)) == [
        (*period, pytest.approx(visitors, rel=0.05, abs=2))
        for *period, visitors in expected
    ]


def test_visitor_estimates_ignore_duplicate_and_incomplete_hits(spark, tmp_path):
    hits = [
        make_hit(1, 0),
        make_hit(1, 2),
        make_hit(1, 2),
        make_hit(2, 2),
        make_hit(None, 3),
        make_hit(3, 3, host=None),
        {"user_id": 4},
    ]
    assert rows(
        approx_unique_visitors(spark, write_raw(spark, tmp_path, web_events=hits)).drop(
            "host"
        )
    ) == [
        ("all", day(0), 2),
        ("day", day(0), 1),
        ("day", day(2), 2),
        ("month", day(-27), 1),
        ("month", day(1), 2),
    ]


def test_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    visits = spark.range(600_000).select(
        F.expr("DATE '2023-03-01' + int(id % 3) AS day"), F.expr("id div 2 AS user")
    )
    daily_sketches = build_distinct_sketches(visits, ["day"], "user")
    assert max(rows(daily_sketches, F.length("sketch"))) < (20_000,)
    monthly_estimates = estimate_distinct_by_period(daily_sketches, [], "day").filter(
        "grain = 'month'"
    )
    assert rows(monthly_estimates, "estimate") == [(pytest.approx(300_000, rel=0.03),)]


def test_storing_sketches_overwrites_only_target_date(spark, database):
    table = f"{database}.sketches"
    hits = create_raw_df(
        spark, "web_events", [make_hit(1, 1), make_hit(1, 2), make_hit(2, 2)]
    )
    for day_number in (1, 2, 2):
        store_visitor_sketches(hits, table, day(day_number))
    estimates = rows(spark.table(table), "event_date", F.hll_sketch_estimate("sketch"))
    assert estimates == [(day(1), 1), (day(2), 2)]


def test_session_percentiles_are_within_rank_tolerance(spark, sample_dir):
    exact_sql = f"""
        WITH {SESSIONS_CTE}
        SELECT host, list_sort(list(num_events)),
            list_sort(list(epoch_ms(session_end) - epoch_ms(session_start) - 300000))
        FROM sessions WHERE host IS NOT NULL GROUP BY host
    """
    metrics_by_host = {
        host: metrics for host, *metrics in run_sql(sample_dir, exact_sql).fetchall()
    }
    estimates = rows(approx_session_quantiles(spark, sample_dir))
    assert [estimate[:2] for estimate in estimates] == list(
        product(sorted(metrics_by_host), (50, 90, 99))
    )
    for host, percentile, count, *values in estimates:
        for value, sorted_values in zip(values, metrics_by_host[host]):
            min_rank = bisect_left(sorted_values, value) + 1
            max_rank = bisect_right(sorted_values, value)
            assert count == len(sorted_values) and min_rank <= max_rank
            assert min_rank - 1 <= count * percentile / 100 <= max_rank + 1


def test_outlier_session_affects_p99_but_not_median(spark, tmp_path):
    messages = [payload(0, ip=f"10.0.0.{n}") for n in range(19)] + [
        payload(n * 300, ip=None) for n in range(50)
    ]
    # Synthetic invalid messages that must be excluded.
    messages += [payload(0, host=None), payload(0, event_time="noon"), "{", None]
    data_dir = write_raw(
        spark,
        tmp_path,
        web_traffic=[
            (message_id, NOON, text) for message_id, text in enumerate(messages)
        ],
    )
    assert rows(approx_session_quantiles(spark, data_dir).drop("host")) == [
        (50, 20, 1, 0),
        (90, 20, 1, 0),
        (99, 20, 50, 49 * 300_000),
    ]


def test_repeat_users_have_higher_return_probability_than_one_time_users(
    spark, tmp_path
):
    repeat_user_hits = [
        make_hit(user, day_number)
        for user in range(10)
        for day_number in range(user % 3 - 40, 32, 3)
    ]
    one_time_user_hits = [
        make_hit(100 + day_number, day_number) for day_number in range(-40, 25)
    ] * 2
    excluded_hits = [make_hit(None, 1), make_hit(999, 25), {"user_id": 998}]
    data_dir = write_raw(
        spark,
        tmp_path,
        web_events=repeat_user_hits + one_time_user_hits + excluded_hits,
    )
    probabilities = dict(
        rows(user_return_model(spark, data_dir), "user_id", "return_probability")
    )
    assert probabilities.keys() == {*range(10), *range(60, 125)}
    assert all(
        (probability > 0.5) == (user < 10)
        for user, probability in probabilities.items()
    )


def test_return_model_beats_recency_and_constant_baselines_on_holdout_week(
    spark, sample_dir
):
    holdout_sql = "SELECT user_id FROM web_events WHERE event_time::DATE BETWEEN '2023-03-25' AND '2023-03-31'"
    returning_users = {user for (user,) in run_sql(sample_dir, holdout_sql).fetchall()}
    users, days_idle, probabilities = zip(*rows(user_return_model(spark, sample_dir)))
    labels = [int(user in returning_users) for user in users]
    assert all(0 < probability < 1 for probability in probabilities)
    assert area_under_roc(probabilities, labels) >= area_under_roc(
        [-days for days in days_idle], labels
    )
    assert mean(
        (probability - label) ** 2 for probability, label in zip(probabilities, labels)
    ) < pvariance(labels)


def test_predictions_ignore_hits_after_cutoff_and_match_saved_model(
    spark, database, tiny_dir, tmp_path
):
    hits = read_raw(spark, tiny_dir, "web_events")
    model_path = str(tmp_path / "model")
    predictions = train_return_model(
        hits, model_path, f"{database}.quality", CUTOFF_DATE
    )
    assert rows(spark.table(f"{database}.quality"), "num_users") == [
        (predictions.count(),)
    ]

    hits_to_cutoff = filter_date_range(hits, None, CUTOFF_DATE).repartition(5)
    cutoff_snapshot = datelist_backfill(hits_to_cutoff, USERS, CUTOFF_DATE)
    assert rows(
        predict_returns(fit_return_model(cutoff_snapshot), cutoff_snapshot)
    ) == rows(predictions)
    score_returns(cutoff_snapshot, model_path, f"{database}.scores", CUTOFF_DATE)
    assert rows(spark.table(f"{database}.scores"), *predictions.columns) == rows(
        predictions
    )


def test_return_probability_is_half_with_insufficient_training_history(spark):
    snapshot = datelist_backfill(
        create_raw_df(spark, "web_events", [make_hit(1, 1), make_hit(2, 3)]),
        USERS,
        day(3),
    )
    predictions = predict_returns(fit_return_model(snapshot), snapshot)
    assert rows(predictions, "user_id", "days_idle", "return_probability") == [
        (1, 2, 0.5),
        (2, 0, 0.5),
    ]


def test_evaluation_metrics_count_ties_as_half(spark):
    rng = random.Random(12)
    scores = [rng.randrange(11) / 10 for _ in range(200)]
    labels = [rng.random() < score for score in scores]
    labeled_predictions = create_df(
        spark, "return_probability double, returned boolean", zip(scores, labels)
    )
    squared_errors = [(score - label) ** 2 for score, label in zip(scores, labels)]
    expected = (
        200,
        area_under_roc(scores, labels),
        mean(squared_errors),
        pvariance(map(int, labels)),
    )
    assert rows(evaluate_predictions(labeled_predictions)) == [pytest.approx(expected)]
