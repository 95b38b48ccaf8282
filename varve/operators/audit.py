"""Daily data quality checks on a fact table: row volume, duplicate rows and missing values."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.operators.sets import union_all


@dataclass(frozen=True)
class AuditThresholds:
    """Daily thresholds, as a percentage of the day's row count or, for volume, of the mean over ``prior_days``."""

    min_volume_percent: int = 50
    max_repeats_percent: int = 5
    max_incomplete_percent: int = 5
    prior_days: int = 7

    def failures(self) -> dict[str, Column]:
        """Map each check to its failure condition. Integer arithmetic avoids rounding errors at the threshold."""
        num_rows = F.col("num_rows")
        return {
            "volume": (num_rows == 0)
            | (
                100 * self.prior_days * num_rows
                < self.min_volume_percent * F.col("prior_rows")
            ),
            "repeats": 100 * F.col("num_repeats") > self.max_repeats_percent * num_rows,
            "incomplete": 100 * F.col("num_incomplete")
            > self.max_incomplete_percent * num_rows,
        }


def audit_daily_quality(
    df: DataFrame,
    date_col: str,
    count_col: str,
    is_complete: Column,
    thresholds: AuditThresholds = AuditThresholds(),
) -> DataFrame:
    """Run daily quality checks on deduplicated rows, where ``count_col`` holds each row's occurrence count.

    Returns one row per calendar day from the first to the last, plus one for null dates if present, with
    ``num_rows``, ``num_repeats``, ``num_incomplete``, ``prior_rows`` and comma-separated ``failed_checks``.
    """
    totals = df.groupBy(date_col).agg(
        F.sum(count_col).alias("num_rows"),
        F.sum(F.col(count_col) - 1).alias("num_repeats"),
        F.sum(F.when(~is_complete, F.col(count_col))).alias("num_incomplete"),
    )
    date_spine = totals.agg(
        F.sequence(F.min(date_col), F.max(date_col)).alias(date_col)
    ).select(F.explode(date_col).alias(date_col))
    following_dates = F.explode(
        F.sequence(F.date_add(date_col, 1), F.date_add(date_col, thresholds.prior_days))
    )
    prior_counts = totals.select(
        following_dates.alias(date_col), F.col("num_rows").alias("prior_rows")
    )

    audited_days = union_all([totals, date_spine]).withColumn("is_due", F.lit(True))
    sums = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in (*totals.drop(date_col).columns, "prior_rows")
    ]
    daily_metrics = (
        union_all([audited_days, prior_counts])
        .groupBy(date_col)
        .agg(*sums, F.bool_or("is_due").alias("is_due"))
    )
    failed_checks = F.concat_ws(
        ",",
        *[
            F.when(condition, check)
            for check, condition in thresholds.failures().items()
        ]
    )
    return (
        daily_metrics.filter("is_due")
        .drop("is_due")
        .withColumn("failed_checks", failed_checks)
    )
