"""Profit from product events, per unit for experiments and per period for investors.

Both are derived from one ledger using exact decimals, so they reconcile and do not depend on how the
data is partitioned.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.functions.nulls import all_not_null
from varve.functions.times import week_start
from varve.operators.joins import join_dimension
from varve.scratch import materialize

MONEY_TYPE = "decimal(24,6)"
RATE_TYPE = "decimal(13,6)"
RATE_COLUMNS = ("unit_cost", "revenue_share")


def build_rate_periods(cost_list: DataFrame) -> DataFrame:
    """Build each event type's rate validity periods. ``valid_until`` is exclusive, and null for the last period.

    Duplicates for an event type and date resolve to the latest entry. A null cost or share defaults to 0.
    """
    rate_aggs = [
        F.zeroifnull(F.max_by(name, "rate_id").try_cast(RATE_TYPE)).alias(name)
        for name in RATE_COLUMNS
    ]
    rates = cost_list.groupBy("event_type", "valid_from").agg(*rate_aggs)
    window = Window.partitionBy("event_type").orderBy("valid_from")
    return rates.withColumn("valid_until", F.lead("valid_from").over(window))


def build_ledger(events: DataFrame, cost_list: DataFrame) -> DataFrame:
    """Compute each event's ``revenue`` and ``cost``, using the rate in effect for its type and date.

    Duplicate events are dropped. An event with no matching rate has zero cost and is flagged ``is_unpriced``.
    """
    deduped = events.select(
        "event_id", "ts", "user_id", "event_type", "value"
    ).distinct()
    day = F.to_date("ts")
    is_purchase = F.col("event_type") == "purchase"
    is_valid = (day >= F.col("valid_from")) & (
        F.isnull("valid_until") | (day < F.col("valid_until"))
    )
    priced = join_dimension(
        deduped,
        materialize(build_rate_periods(cost_list)),
        ["event_type"],
        "left",
        is_valid,
        events,
    )
    revenue = F.zeroifnull(F.when(is_purchase, F.col("value").try_cast(MONEY_TYPE)))
    cost = F.zeroifnull(revenue * F.col("revenue_share") + F.col("unit_cost"))
    return priced.select(
        "user_id",
        "ts",
        is_purchase.alias("is_purchase"),
        F.isnull("valid_from").alias("is_unpriced"),
        revenue.alias("revenue"),
        cost.cast(MONEY_TYPE).alias("cost"),
    )


def compute_user_profit(entries: DataFrame) -> DataFrame:
    """Aggregate a ledger per non-null user: purchases, unpriced events, ``revenue``, ``cost`` and ``profit``."""
    return entries.filter(all_not_null("user_id")).groupBy("user_id").agg(*_totals())


def compute_period_profit(entries: DataFrame) -> DataFrame:
    """Aggregate a ledger per ``grain`` (day, week, month) and ``period_start``, with margin and profit change.

    Entries with a null timestamp form their own period, so every grain adds up to the same totals.
    ``profit_change`` is the difference from the most recent earlier period that has entries.
    """
    daily = entries.groupBy(F.to_date("ts").alias("_day")).agg(*_totals())
    day = F.col("_day")
    period_starts = F.create_map(
        F.lit("day"),
        day,
        F.lit("week"),
        week_start(day),
        F.lit("month"),
        F.trunc(day, "month"),
    )
    periods = (
        daily.select("*", F.explode(period_starts).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(*[F.sum(name).alias(name) for name in daily.drop("_day").columns])
    )
    dated_profit = F.when(F.isnotnull("period_start"), F.col("profit"))
    previous_profit = F.lag(dated_profit).over(
        Window.partitionBy("grain").orderBy("period_start")
    )
    margin = F.try_divide(F.col("profit").cast("double"), "revenue")
    return periods.withColumns(
        {"margin": margin, "profit_change": dated_profit - previous_profit}
    )


def _totals() -> list[Column]:
    return [
        F.count_if("is_purchase").alias("num_purchases"),
        F.count_if("is_unpriced").alias("unpriced_events"),
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
        (F.sum("revenue") - F.sum("cost")).alias("profit"),
    ]
