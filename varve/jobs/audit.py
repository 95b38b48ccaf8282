"""Write-audit-publish (WAP): a day's hits are published only after passing data quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.functions.nulls import all_not_null
from varve.jobs.hits import DAILY_LAYOUT, HIT_FIELDS, with_event_date
from varve.operators.audit import AuditThresholds, audit_daily_quality
from varve.operators.joins import join_dimension
from varve.scratch import intermediates, stage
from varve.session import run_concurrently
from varve.sources.tables import append_table, replacing

DAY, COPIES = "event_date", "_copies"
REQUIRED = tuple(field.name for field in HIT_FIELDS if field.required)


@intermediates()
def publish_audited_hits(
    hits: DataFrame,
    target: str,
    min_volume_percent: int = AuditThresholds.min_volume_percent,
    max_repeats_percent: int = AuditThresholds.max_repeats_percent,
    max_incomplete_percent: int = AuditThresholds.max_incomplete_percent,
) -> DataFrame:
    """Replace a table with the deduplicated hits from days that pass the audit, and return the audit report.

    A day fails if it is empty, if its row count is far below the mean of the previous seven days, or if too many
    rows are duplicates or lack a page, host or timestamp. All rows from failed days go to ``<target>_quarantine``
    with the failure reasons, and the report goes to ``<target>_audit``. All three tables are fully written before
    any is published, and the target is published last.
    """
    spark = hits.sparkSession
    dated_hits = with_event_date(hits)
    thresholds = AuditThresholds(
        min_volume_percent, max_repeats_percent, max_incomplete_percent
    )
    deduped_df = stage(
        dated_hits.groupBy(*dated_hits.columns).agg(F.count("*").alias(COPIES))
    )
    audit_df = stage(
        audit_daily_quality(
            deduped_df, DAY, COPIES, all_not_null(*REQUIRED), thresholds
        )
    )

    passed_df = _join_on_day_null_safe(
        deduped_df.drop(COPIES), audit_df.filter("failed_checks = ''").select(DAY)
    )
    failed_df = _join_on_day_null_safe(
        dated_hits, audit_df.filter("failed_checks != ''").select(DAY, "failed_checks")
    )
    with replacing(spark, f"{target}_quarantine", f"{target}_audit", target) as (
        staging_quarantine,
        staging_audit,
        staging_target,
    ):
        run_concurrently(
            spark,
            lambda: append_table(
                DAILY_LAYOUT.arrange(passed_df), staging_target, DAILY_LAYOUT
            ),
            lambda: append_table(
                DAILY_LAYOUT.arrange(failed_df), staging_quarantine, DAILY_LAYOUT
            ),
        )
        published_counts = stage(
            spark.table(staging_target)
            .groupBy(DAY)
            .agg(F.count("*").alias("published_rows"))
        )
        append_table(
            _join_on_day_null_safe(audit_df, published_counts, "left").fillna(
                {"published_rows": 0}
            ),
            staging_audit,
        )
    return spark.table(f"{target}_audit")


def _join_on_day_null_safe(
    rows: DataFrame, days: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on the event date, treating null dates as equal."""
    left_df, right_df = (df.withColumn("_day", F.struct(DAY)) for df in (rows, days))
    return join_dimension(left_df, right_df.drop(DAY), ["_day"], how).drop("_day")
