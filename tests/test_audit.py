import pytest

from tests.support import day, make_hit, create_raw_df, rows
from varve.jobs import audit
from varve.jobs.audit import publish_audited_hits
from varve.jobs.hits import DAILY_LAYOUT
from varve.sources.tables import get_table_layout


def test_publishes_days_at_threshold_and_quarantines_failures_with_reasons(
    spark, database, as_if_large
):
    hits_at_threshold = [
        *[make_hit(user, 1) for user in range(133)],
        *[make_hit(0, 1, url=None)] * 7,
    ]
    records = [
        *hits_at_threshold,
        *[make_hit(user, 2) for user in range(10)],
        *[make_hit(1, 4, host=None)] * 2,
        *[make_hit(min(user, 18), 9) for user in range(20)],
        {"user_id": 1},
    ]
    table = f"{database}.hits"
    assert rows(
        publish_audited_hits(create_raw_df(spark, "web_events", records), table)
    ) == [
        (day(1), 140, 6, 7, 0, "", 134),
        (day(2), 10, 0, 0, 140, "", 10),
        (day(3), 0, 0, 0, 150, "volume", 0),
        (day(4), 2, 1, 2, 150, "volume,repeats,incomplete", 0),
        *[(day(day_number), 0, 0, 0, 152, "volume", 0) for day_number in range(5, 9)],
        (day(9), 20, 1, 0, 12, "", 19),
        (None, 1, 0, 1, 0, "incomplete", 0),
    ]
    assert (
        spark.table(table).count() == 163
        and get_table_layout(spark, table) == DAILY_LAYOUT
    )
    assert rows(spark.table(f"{table}_quarantine"), "event_date", "failed_checks") == [
        *[(day(4), "volume,repeats,incomplete")] * 2,
        (None, "incomplete"),
    ]


def test_output_is_not_visible_until_run_completes(spark, database, monkeypatch):
    table = f"{database}.hits"
    original_append = audit.append_table
    publish_audited_hits(
        create_raw_df(spark, "web_events", [make_hit(1, 1)] * 2),
        table,
        max_repeats_percent=50,
    )

    def fail_after_audit_append(df, table_name, *layout):
        original_append(df, table_name, *layout)
        assert rows(spark.table(table), "user_id") == [(1,)]
        if "_audit" in table_name:
            raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(audit, "append_table", fail_after_audit_append)
        publish_audited_hits(
            create_raw_df(spark, "web_events", [make_hit(2, 2)]), table
        )
    assert (
        rows(spark.table(table), "user_id")
        == rows(spark.table(f"{table}_audit"), "published_rows")
        == [(1,)]
    )
    assert (
        rows(publish_audited_hits(create_raw_df(spark, "web_events", []), table))
        == rows(spark.table(table))
        == []
    )
