"""IPv4 geolocation against an IP range table, for batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.functions.nulls import all_not_null
from varve.functions.text import ipv4_to_long
from varve.operators.joins import join_dimension
from varve.scratch import materialize

# Maps each output location column to its source column in the range table.
LOCATION_COLS = {"country": "country_code", "state": "region_name", "city": "city_name"}

# Addresses are binned into blocks of 4,096, which turns the range join into an equi-join.
BLOCK_BITS = 12
COARSE_BLOCK_BITS = 22
MAX_IPV4_ADDRESS = 2**32 - 1


def geolocate(df: DataFrame, ranges: DataFrame, ip_col: str = "ip") -> DataFrame:
    """Add ``country``, ``state``, ``city`` and their JSON form ``geodata``, with one output row per input row.

    If several ranges contain an address, the one with the highest start is used. Unknown location fields
    become empty strings. For unmatched addresses, the three columns are null and ``geodata`` is ``{}``.
    """
    numeric_ip_df = df.withColumn("_number", ipv4_to_long(F.col(ip_col)))
    binned_df = numeric_ip_df.withColumn("_block", F.shiftright("_number", BLOCK_BITS))
    in_range = (F.col("_number") >= F.col("_start")) & (
        F.col("_number") < F.col("_stop")
    )
    joined_df = join_dimension(
        binned_df,
        materialize(_build_disjoint_segments(ranges)),
        ["_block"],
        "left",
        in_range,
    )
    return joined_df.select(
        *df.columns, F.coalesce("geodata", F.lit("{}")).alias("geodata"), *LOCATION_COLS
    )


def _build_disjoint_segments(ranges: DataFrame) -> DataFrame:
    """Split each block at range boundaries into disjoint segments, each with its highest-priority location.

    Resolving overlaps in the lookup table ensures that an address matches at most one row. This avoids
    ranking the large side after the join, which streaming does not support.
    """
    location = F.struct(
        *[
            F.coalesce(source, F.lit("")).alias(name)
            for name, source in LOCATION_COLS.items()
        ]
    )
    intervals_df = ranges.select(
        F.greatest("ip_from", F.lit(0)).alias("start"),
        (F.least("ip_to", F.lit(MAX_IPV4_ADDRESS)) + 1).alias("stop"),
        F.struct("ip_from", location.alias("place")).alias("claim"),
    ).filter("start < stop")
    # Split and deduplicate on coarse blocks first, so that wide ranges do not each explode into a million blocks.
    coarse_df = (
        _split_ranges_by_block(intervals_df, COARSE_BLOCK_BITS)
        .groupBy("start", "stop")
        .agg(F.max("claim").alias("claim"))
    )
    block_ranges = F.col("_pieces")
    boundaries_df = (
        _split_ranges_by_block(coarse_df, BLOCK_BITS)
        .groupBy("_block")
        .agg(F.collect_list(F.struct("claim", "start", "stop")).alias("_pieces"))
        .withColumn(
            "_cuts",
            F.sort_array(F.array_union(block_ranges["start"], block_ranges["stop"])),
        )
    )

    def covers_segment(candidate: Column) -> Column:
        return (candidate["start"] <= F.col("_start")) & (
            F.col("_start") < candidate["stop"]
        )

    segments_df = boundaries_df.select(
        "*", F.posexplode("_cuts").alias("_index", "_start")
    ).select(
        "_block",
        "_start",
        F.get("_cuts", F.col("_index") + 1).alias("_stop"),
        F.array_max(F.filter(block_ranges, covers_segment))["claim"]["place"].alias(
            "_place"
        ),
    )
    return segments_df.filter(all_not_null("_place")).select(
        "_block", "_start", "_stop", "_place.*", F.to_json("_place").alias("geodata")
    )


def _split_ranges_by_block(ranges: DataFrame, block_bits: int) -> DataFrame:
    """Split each half-open range ``[start, stop)`` into one row per ``_block`` that it overlaps."""
    blocks = F.sequence(
        F.shiftright("start", block_bits), F.shiftright(F.col("stop") - 1, block_bits)
    )
    return ranges.withColumn("_block", F.explode(blocks)).withColumns(
        {
            "start": F.greatest("start", F.shiftleft("_block", block_bits)),
            "stop": F.least("stop", F.shiftleft(F.col("_block") + 1, block_bits)),
        }
    )
