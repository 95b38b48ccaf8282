import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import list_data_files, rows
from varve.operators.bloom import BLOOM_BYTES_KEY, BloomFilter, build_bloom_predicate
from varve.operators.components import label_components
from varve.scratch import intermediates, materialize, stage
from varve.session import run_concurrently, session_settings, with_session_settings


def test_scope_cleans_up_only_its_own_intermediates(spark, leftovers):
    input_df = stage(spark.range(3))
    dirs_before = leftovers()
    with intermediates():
        with intermediates() as inner_scope:
            staged_df, materialized_df = run_concurrently(
                spark, lambda: stage(input_df), lambda: materialize(input_df)
            )
            retained_df = inner_scope.keep(stage(staged_df.union(materialized_df)))
            inner_scope.release(input_df, staged_df)
            assert len(leftovers() - dirs_before) == 2
            with pytest.raises(ValueError, match="can be kept"):
                inner_scope.keep(materialized_df.limit(1))
        assert (
            leftovers() - dirs_before == {list_data_files(retained_df)[0].parent}
            and retained_df.count() == 6
        )
    assert leftovers() == dirs_before and input_df.count() == 3


def test_intermediates_are_cleaned_up_on_failure(spark, leftovers):
    with pytest.raises(Exception, match="made-up failure"), intermediates():
        stage(
            stage(spark.range(3)).selectExpr(
                "int(raise_error('made-up failure')) AS id"
            )
        )
    assert not leftovers()


def test_iterative_operator_retains_only_final_result(spark, leftovers):
    labels_df = label_components(spark.range(12).selectExpr("id", "id + 1"))
    assert len(leftovers()) == 1 and rows(
        labels_df.groupBy("label").count(), "count"
    ) == [(13,)]


def test_per_query_settings_inherit_session_conf_without_modifying_it(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        non_ansi_df = with_session_settings(
            spark.range(1), {"spark.sql.ansi.enabled": "false"}
        )
    assert rows(non_ansi_df.selectExpr("1 / id", "current_timezone()")) == [
        (None, "Asia/Tokyo")
    ]
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


@pytest.mark.parametrize(("limit", "most_strangers"), [(2**20, 1_000), (1_000, 60_000)])
def test_bloom_filter_has_no_false_negatives_regardless_of_size_or_key_type(
    spark, limit, most_strangers
):
    with session_settings(spark, {BLOOM_BYTES_KEY: str(limit)}):
        filtered_df = spark.range(105_000).filter(
            build_bloom_predicate(
                spark.range(5_000).selectExpr("int(id) AS id"), ["id"]
            )
        )
    assert (
        filtered_df.filter("id < 5000").count() == 5_000
        and filtered_df.count() < 5_000 + most_strangers
    )


def test_bloom_filter_respects_size_limit_and_column_and_array_lookups_agree(spark):
    hashes_df = spark.range(4_000).select(F.xxhash64("id").alias("hash"))
    with session_settings(spark, {BLOOM_BYTES_KEY: "800"}):
        bloom = BloomFilter.of(hashes_df.limit(1_000), 1_000)
    hashes, column_results = map(
        np.array, zip(*rows(hashes_df, "hash", bloom.admits(spark, F.col("hash"))))
    )
    assert (
        bloom.words.nbytes == 800
        and (bloom.admits_each(hashes) == column_results).all()
    )
    assert not BloomFilter.of(hashes_df.limit(0), 0).admits_each(hashes).any()
