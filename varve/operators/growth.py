"""Growth accounting, engagement and retention metrics computed from user date lists.

A date list snapshot contains each user's full activity history, so reports for all earlier days are
derived from a single snapshot, without generating a row per user and calendar day.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.times import period_spine, week_start
from varve.operators.datelists import ACTIVE_DATES_COL, SNAPSHOT_DATE_COL

# Maps each engagement report column to its lookback window in days.
ENGAGEMENT_WINDOW_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 31}


@dataclass(frozen=True)
class Cadence:
    """Retention and churn thresholds, in days since a user's previous activity.

    A user who returns within ``return_within`` days is ``Retained``, and ``Resurrected`` after that. An
    inactive user is ``Retained`` before day ``churn_on``, ``Churned`` on that day and ``Stale`` afterwards.
    """

    name: str
    return_within: int
    churn_on: int

    def active_state(self, gap_days: Column) -> Column:
        returning_state = F.when(gap_days <= self.return_within, "Retained").otherwise(
            "Resurrected"
        )
        return F.when(gap_days.isNull(), "New").otherwise(returning_state)

    def idle_state(self, gap_days: Column) -> Column:
        lapsed_state = F.when(gap_days == self.churn_on, "Churned").otherwise("Stale")
        return F.when(gap_days < self.churn_on, "Retained").otherwise(lapsed_state)

    def state(self, dates_col: str) -> Column:
        """Return a user's growth state on the snapshot date, given the active dates in ``dates_col``."""
        last_date, previous_date = (
            F.try_element_at(dates_col, F.lit(index)) for index in (-1, -2)
        )
        active_case = F.when(
            last_date == F.col(SNAPSHOT_DATE_COL),
            self.active_state(F.datediff(last_date, previous_date)),
        )
        return active_case.otherwise(
            self.idle_state(F.datediff(SNAPSHOT_DATE_COL, last_date))
        )


DAILY = Cadence("daily", return_within=1, churn_on=1)
WEEKLY = Cadence("weekly", return_within=7, churn_on=8)


def with_growth_states(
    datelists: DataFrame, cadences: Sequence[Cadence] = (DAILY, WEEKLY)
) -> DataFrame:
    """Add each user's first and last active dates, and their state on the snapshot date for each cadence."""
    first_date, last_date = (
        F.try_element_at(ACTIVE_DATES_COL, F.lit(index)) for index in (1, -1)
    )
    state_cols = [
        cadence.state(ACTIVE_DATES_COL).alias(f"{cadence.name}_active_state")
        for cadence in cadences
    ]
    return datelists.select(
        *datelists.drop(ACTIVE_DATES_COL, SNAPSHOT_DATE_COL).columns,
        first_date.alias("first_active_date"),
        last_date.alias("last_active_date"),
        *state_cols,
        ACTIVE_DATES_COL,
        SNAPSHOT_DATE_COL,
    )


def count_growth_states(
    snapshot: DataFrame,
    segments: Sequence[str] = (),
    cadences: Sequence[Cadence] = (DAILY, WEEKLY),
) -> DataFrame:
    """Count users per ``cadence``, ``state`` and day through the snapshot date, omitting zero counts."""
    phases = []
    for cadence in cadences:
        cadence_name = F.lit(cadence.name)
        churn_day = cadence.churn_on
        phases.append(
            _build_phase(
                0, 1, cadence=cadence_name, state=cadence.active_state(F.col("_gap"))
            )
        )
        for start, stop in (
            (1, churn_day),
            (churn_day, churn_day + 1),
            (churn_day + 1, None),
        ):
            phases.append(
                _build_phase(
                    start,
                    stop,
                    cadence=cadence_name,
                    state=cadence.idle_state(F.lit(start)),
                )
            )
    return _count_users_per_day(
        snapshot, segments, ["cadence", "state"], phases
    ).filter("num_users > 0")


def compute_daily_growth(
    snapshot: DataFrame, segments: Sequence[str] = ()
) -> DataFrame:
    """Compute new, retained, resurrected and churned user counts and ``net_growth`` per segment and day."""
    state_counts = [
        _count_users_where(F.col("state") == state).alias(f"{state.lower()}_users")
        for state in ("New", "Retained", "Resurrected", "Churned")
    ]
    daily_df = (
        count_growth_states(snapshot, segments, [DAILY])
        .groupBy(*segments, SNAPSHOT_DATE_COL)
        .agg(*state_counts)
    )
    return daily_df.withColumn(
        "net_growth", F.expr("new_users + resurrected_users - churned_users")
    )


def active_users(
    snapshot: DataFrame,
    segments: Sequence[str] = (),
    spans: Mapping[str, int] = ENGAGEMENT_WINDOW_DAYS,
) -> DataFrame:
    """Compute exact active user counts over each trailing window in ``spans``, per day through the snapshot date."""
    phases = [_build_phase(0, days, span=F.lit(name)) for name, days in spans.items()]
    counts = [_count_users_where(F.col("span") == name).alias(name) for name in spans]
    return (
        _count_users_per_day(snapshot, segments, ["span"], phases)
        .groupBy(*segments, SNAPSHOT_DATE_COL)
        .agg(*counts)
    )


def _count_users_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("num_users")).otherwise(0))


def _build_phase(start: int, stop: int | None, **labels: Column) -> Column:
    """Build a labeled date interval covering days ``[start, stop)`` after a visit, truncated at the next visit."""
    return F.struct(
        *[label.alias(name) for name, label in labels.items()],
        F.date_add("_visit", start).alias("_start"),
        F.least("_next_visit", F.date_add("_visit", F.lit(stop).cast("int"))).alias(
            "_stop"
        ),
    )


def _count_users_per_day(
    snapshot: DataFrame,
    segments: Sequence[str],
    label_cols: Sequence[str],
    phases: Sequence[Column],
) -> DataFrame:
    """Count users per day and label, based on the ``phases`` (date intervals) that follow each visit.

    Each phase emits +1 on its first day and -1 on the day after its last, and a running sum of these
    deltas gives the user count. The deltas are pre-aggregated before the shuffle, so each window
    partition has at most one row per day.
    """
    visits_df = snapshot.select(
        "*", F.posexplode(ACTIVE_DATES_COL).alias("_index", "_visit")
    ).withColumns(
        {
            "_gap": F.datediff("_visit", F.get(ACTIVE_DATES_COL, F.col("_index") - 1)),
            "_next_visit": F.coalesce(
                F.get(ACTIVE_DATES_COL, F.col("_index") + 1),
                F.date_add(SNAPSHOT_DATE_COL, 1),
            ),
        }
    )
    visit_counts_df = visits_df.groupBy(
        *segments, SNAPSHOT_DATE_COL, "_visit", "_gap", "_next_visit"
    ).count()
    intervals_df = visit_counts_df.select(
        *segments, SNAPSHOT_DATE_COL, "count", F.inline(F.array(*phases))
    ).filter("_start < _stop")
    group_cols = [*segments, *label_cols]
    deltas_df = (
        intervals_df.selectExpr(
            "*", "stack(2, _start, count, _stop, -count) AS (_day, _change)"
        )
        .groupBy(*group_cols, SNAPSHOT_DATE_COL, "_day")
        .agg(F.sum("_change").alias("_change"))
    )
    window_spec = Window.partitionBy(*group_cols).orderBy("_day")
    running_totals_df = deltas_df.withColumns(
        {
            "num_users": F.sum("_change").over(window_spec),
            "_holds_through": F.coalesce(
                F.date_sub(F.lead("_day").over(window_spec), 1), SNAPSHOT_DATE_COL
            ),
        }
    )
    date_spine = period_spine(F.col("_day"), F.col("_holds_through")).alias(
        SNAPSHOT_DATE_COL
    )
    return running_totals_df.select(*segments, date_spine, *label_cols, "num_users")


def compute_cohort_activity(snapshot: DataFrame, weekly: bool = False) -> DataFrame:
    """Group users into daily or weekly cohorts by first activity and count the active users in each period.

    Returns ``cohort``, ``age`` in days or weeks, ``cohort_size``, ``num_active`` and ``pct_active``, through
    the period containing the snapshot date. Weeks start on Monday.
    """
    period_days = 7 if weekly else 1
    periods = (
        F.array_distinct(F.transform(ACTIVE_DATES_COL, week_start))
        if weekly
        else F.col(ACTIVE_DATES_COL)
    )
    visits_df = snapshot.select(SNAPSHOT_DATE_COL, periods.alias("_periods")).select(
        SNAPSHOT_DATE_COL,
        F.col("_periods")[0].alias("cohort"),
        F.explode("_periods").alias("_period"),
    )
    cohorts_df = (
        visits_df.groupBy(SNAPSHOT_DATE_COL, "cohort", "_period")
        .count()
        .groupBy(SNAPSHOT_DATE_COL, "cohort")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_period", "count"))).alias(
                "_active"
            )
        )
    )
    activity_df = cohorts_df.withColumn(
        "_period", period_spine(F.col("cohort"), F.col(SNAPSHOT_DATE_COL), period_days)
    ).select(
        "cohort",
        (F.datediff("_period", "cohort") / period_days).cast("int").alias("age"),
        F.try_element_at("_active", "cohort").alias("cohort_size"),
        F.zeroifnull(F.try_element_at("_active", "_period")).alias("num_active"),
    )
    return activity_df.withColumn(
        "pct_active", F.col("num_active") / F.col("cohort_size")
    )


def compute_retention_by_age(snapshot: DataFrame) -> DataFrame:
    """Compute day-N retention, counting only users first active at least N days before the snapshot date."""
    grouped_by_age = compute_cohort_activity(snapshot).groupBy(
        F.col("age").alias("days_since_first_active")
    )
    retention_df = grouped_by_age.agg(
        F.sum("cohort_size").alias("num_users"), F.sum("num_active").alias("num_active")
    )
    return retention_df.withColumn(
        "pct_active", F.col("num_active") / F.col("num_users")
    )
