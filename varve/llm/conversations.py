"""Repair the structure of chat transcripts with minimum-cost deletions, role changes and insertions.

Turns are sorted globally, and each is encoded as one symbol for its role and defect type. Conversations are split
into segments of bounded length, so no task has to hold an entire conversation. Each task compresses its segments
into one grammar and evaluates it as described in ``transfer``. For multi-segment conversations, only the transfer
matrices are brought together, to resolve the states at the segment boundaries.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varve.llm.runtime import prepare_workers, sanitize_text
from varve.llm.transfer import (
    END_SYMBOL,
    DEFECT_TYPES,
    ROLE_INITIALS,
    START,
    TERMINALS,
    EditCosts,
    Path,
    extend,
    iter_leaves,
    replay,
    compute_transfer_matrices,
)
from varve.operators.skew import (
    SALT_BUCKETS_COL,
    find_hot_keys,
    deterministic_salt,
    with_salt_bucket_counts,
)
from varve.scratch import RELEASE_SHUFFLES, intermediates, stage
from varve.session import (
    rebind_to_session,
    get_shuffle_partitions,
    with_session_settings,
)

SEGMENT_TURNS = 16_384

# Approximate number of turns per grammar, which bounds a task's memory usage.
MAX_TURNS_PER_GRAMMAR = 100_000
RECORDS_PER_BATCH = 64

WHITESPACE = " \t\n\x0b\x0c\r"

# Matches the first role initial of each valid transition between adjacent turns.
VALID_TRANSITION_PATTERN = "s(?=u)|u(?=a)|a(?=u)"

_COST_MATRIX_SCHEMA = "matrix array<array<struct<state: int, cost: bigint>>>"
_BOUNDARY_SCHEMA = "first bigint, entry int, exit int"
_REPAIR_SCHEMA = "cost bigint, audit string, steps array<struct<edit: string, used: int, role: string>>"


class TurnColumns(NamedTuple):
    """Column names of a turns table."""

    conversation: str = "conv_id"
    turn: str = "turn"
    role: str = "role"
    text: str = "text"


@dataclass(frozen=True)
class RepairResult:
    """The materialised result of ``repair_conversations``.

    ``turns`` holds the repaired conversations: the id, ``turn`` renumbered from 0, ``role``, ``text``, the ``edit``
    that produced the row (K kept, R role changed, I inserted) and its ``source_turn``.
    """

    turns: DataFrame
    segments: DataFrame
    gaps: DataFrame

    def report(self, with_audit: bool = True) -> DataFrame:
        """Return each conversation's turn number ``gaps``, defect counts, ``illegal`` role transitions and ``cost``.

        ``audit`` lists every edit, including D for deletions. It stores one character per turn in a single row, so
        disable it if a conversation may have a billion turns.
        """
        previous_initial = F.lag(F.right("initials", F.lit(1)), default="").over(
            _segment_window()
        )
        metric_cols = [*DEFECT_TYPES[1:], "illegal", "cost"]
        segment_metrics = self.segments.withColumn(
            "illegal", _count_invalid_transitions(F.col("initials"))
        )
        endpoints = segment_metrics.withColumn(
            "initials",
            F.concat(F.left("initials", F.lit(1)), F.right("initials", F.lit(1))),
        )
        invalid_at_boundary = _count_invalid_transitions(
            F.concat(previous_initial, F.left("initials", F.lit(1)))
        )
        partial_metrics = endpoints.withColumn(
            "illegal", F.col("illegal") + invalid_at_boundary
        ).unionByName(self.gaps, allowMissingColumns=True)
        audit = F.array_join(
            F.sort_array(F.collect_list(F.struct("first", "audit")))["audit"], ""
        ).alias("audit")
        totals = [F.sum(name).alias(name) for name in ("gaps", *metric_cols)]
        report = partial_metrics.groupBy("id").agg(*totals, *[audit] * with_audit)
        return report.toDF(self.turns.columns[0], *report.columns[1:])


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    columns: TurnColumns = TurnColumns(),
    segment_turns: int = SEGMENT_TURNS,
) -> RepairResult:
    """Make every conversation well formed at minimum cost, breaking ties by the smallest audit string.

    Roles are identified by their first letter. Each turn gets the first defect that applies: ``blank`` if it has only
    ASCII whitespace, ``duplicate`` if the same role and text occurred earlier, ``truncated`` unless it ends in one of
    ``.!?``. Blank and duplicate turns are always deleted, and inserted turns have empty text.

    Turns are ordered by turn number (nulls first), then role, then text; a repeated row counts as a duplicate.
    A null role or text is treated as empty, and rows with a null id form one conversation. Texts and conversations
    can be any length, and ``segment_turns`` does not affect the result. Other columns are ignored regardless of
    their names, and empty input returns no rows.
    """
    spark = turns.sparkSession
    prepare_workers(spark)
    input_cols = (
        columns.conversation,
        F.col(columns.turn).cast("bigint"),
        sanitize_text(columns.role),
        sanitize_text(columns.text),
    )
    sanitized = with_session_settings(
        turns.select(*input_cols).toDF("id", "turn", "role", "text"), RELEASE_SHUFFLES
    )
    with intermediates() as scope:
        numbered = stage(_number(sanitized))
        segments = stage(_build_segments(numbered, segment_turns))
        solved = stage(
            _solve_segments(segments, stage(_borders(segments, costs)), costs)
        )
        expected_turns = F.max("turn") - F.min("turn") + 1
        gaps = numbered.groupBy("id").agg(
            F.zeroifnull(expected_turns - F.count_distinct("turn")).alias("gaps")
        )
        results = stage(_apply_edits(solved, numbered)), solved, stage(gaps)
        repaired, *report_inputs = (
            rebind_to_session(spark, scope.keep(result)) for result in results
        )
    return RepairResult(
        repaired.toDF(columns.conversation, *repaired.columns[1:]), *report_inputs
    )


def hash_transcripts(
    turns: DataFrame, columns: TurnColumns = TurnColumns()
) -> DataFrame:
    """Return each conversation's id and the ``sha256`` of its ``role:text`` lines, for comparison or deduplication.

    SHA-256 is sequential, so each conversation's turns are streamed through a single task without being accumulated.
    """
    prepare_workers(turns.sparkSession)
    line = F.concat(
        sanitize_text(columns.role), F.lit(":"), sanitize_text(columns.text)
    ).cast("binary")
    lines = turns.select(columns.conversation, columns.turn, line).toDF(
        "id", "turn", "line"
    )

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation_id, records in groupby(_iter_records(batches), itemgetter(0)):
            digest = sha256(next(records)[1])
            for _, next_line in records:
                digest.update(b"\n" + next_line)
            yield conversation_id, digest.hexdigest()

    sorted_lines = (
        lines.repartition("id").sortWithinPartitions(*lines.columns).drop("turn")
    )
    schema = StructType([lines.schema["id"]]).add("sha256", "string")
    return _map_records(sorted_lines, compute_digests, schema).toDF(
        columns.conversation, "sha256"
    )


def _segment_window() -> Window:
    return Window.partitionBy("id").orderBy("first")


def _count_invalid_transitions(initials: Column) -> Column:
    return (
        F.length(initials)
        - 1
        - F.regexp_count(initials, F.lit(VALID_TRANSITION_PATTERN))
    )


def _number(turns: DataFrame) -> DataFrame:
    """Sort the turns and assign each a monotonically increasing ``place`` that is consecutive within a partition.

    Rows are range-partitioned by id and turn. Hot keys are further split by role, text and a salt.
    """
    key_cols = ["id", "turn"]
    is_hot = F.col(SALT_BUCKETS_COL) > 1
    salted = with_salt_bucket_counts(
        turns, key_cols, find_hot_keys(turns, key_cols)
    ).withColumn("spread", deterministic_salt(turns.drop("text")))
    hot_key_cols = [F.when(is_hot, F.col(name)) for name in ("role", "text", "spread")]
    partitioned = salted.repartitionByRange(
        get_shuffle_partitions(turns.sparkSession), *key_cols, *hot_key_cols
    ).select(*turns.columns)
    return partitioned.sortWithinPartitions(*turns.columns).select(
        "*",
        F.monotonically_increasing_id().alias("place"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1)).alias("ending"),
    )


def _build_segments(numbered: DataFrame, size: int) -> DataFrame:
    """Split conversations into runs of consecutive turns, keyed by ``first``, with ``symbols`` and defect counts."""
    first_occurrences = numbered.groupBy("id", "role", "digest").agg(
        F.min("place").alias("place")
    )
    flagged = numbered.join(
        first_occurrences.select("place", F.lit(True).alias("is_original")),
        "place",
        "left",
    )
    defect = (
        F.when(F.col("ending") == "", "blank")
        .when(F.isnull("is_original"), "duplicate")
        .when(~F.col("ending").isin(*".!?"), "truncated")
        .otherwise("none")
    )
    first_letter = F.left("role", F.lit(1))
    initial = F.when(first_letter.isin(*ROLE_INITIALS), first_letter).otherwise(
        ROLE_INITIALS[-1]
    )
    classified = flagged.select(
        "id", "place", defect.alias("fault"), initial.alias("initial")
    )
    symbol = (
        F.array_position(
            F.lit(list(map("".join, TERMINALS))), F.concat("initial", "fault")
        )
        - 1
    )

    partition_id = F.shiftright("place", 33)
    segments = classified.groupBy(
        "id", partition_id, F.col("place") - F.col("place") % size
    ).agg(
        F.min("place").alias("first"),
        F.sort_array(
            F.collect_list(F.struct("place", F.char(symbol).alias("symbol"), "initial"))
        ).alias("turns"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in DEFECT_TYPES[1:]],
    )
    symbols = F.array_join("turns.symbol", "").cast("binary")
    initials = F.array_join("turns.initial", "")
    return segments.select(
        "id",
        "first",
        symbols.alias("symbols"),
        initials.alias("initials"),
        *DEFECT_TYPES[1:],
    )


def _borders(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return the optimal repair's entry and exit states for each segment of a multi-segment conversation."""

    def compute_cost_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for segment_batch in _batch_segments(batches):
            matrices = compute_transfer_matrices(
                [symbols for symbols, *_ in segment_batch], costs
            )
            for symbols, *key in segment_batch:
                yield *key, [
                    [(path.state, path.cost) for path in paths]
                    for paths in matrices[symbols]
                ]

    def resolve_boundary_states(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        (end_matrix,) = compute_transfer_matrices([bytes([END_SYMBOL])], costs).values()
        for _, records in groupby(_iter_records(batches), itemgetter(0)):
            paths = [Path(START, 0, "")]
            for _, segment_id, matrix in records:
                annotated_matrix = [
                    [
                        Path(**cell, rope=[segment_id, from_state, cell["state"]])
                        for cell in row
                    ]
                    for from_state, row in enumerate(matrix)
                ]
                paths = extend(paths, annotated_matrix)
            ((_, _, (trace, _)),) = extend(paths, end_matrix)
            _, *boundaries, (last_segment_id, entry_state, _) = iter_leaves(trace)
            yield from [*boundaries, (last_segment_id, entry_state, None)]

    segment_counts = segments.select(
        "first", F.count("*").over(Window.partitionBy("id")).alias("segments")
    )
    multi_segment = segments.join(segment_counts.where("segments > 1"), "first").select(
        "symbols", "id", "first"
    )
    cost_matrices = _map_records(
        multi_segment,
        compute_cost_matrices,
        StructType(
            [
                *multi_segment.drop("symbols").schema,
                *StructType.fromDDL(_COST_MATRIX_SCHEMA),
            ]
        ),
    )
    sorted_matrices = cost_matrices.repartition("id").sortWithinPartitions(
        "id", "first"
    )
    return _map_records(
        sorted_matrices, resolve_boundary_states, StructType.fromDDL(_BOUNDARY_SCHEMA)
    )


def _solve_segments(
    segments: DataFrame, boundaries: DataFrame, costs: EditCosts
) -> DataFrame:
    """Add each segment's ``cost``, ``audit`` and ``steps``. A null exit state marks a conversation's last segment."""

    def compute_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for segment_batch in _batch_segments(batches):
            sequences = [
                symbols + bytes([END_SYMBOL] * (exit_state is None))
                for symbols, _, exit_state, *_ in segment_batch
            ]
            matrices = compute_transfer_matrices(sequences, costs)
            for sequence, (_, entry_state, exit_state, *passthrough_values) in zip(
                sequences, segment_batch
            ):
                (best_path,) = (
                    path
                    for path in matrices[sequence][entry_state]
                    if exit_state in (None, path.state)
                )
                audit = "".join(iter_leaves(best_path.rope))
                yield *passthrough_values, best_path.cost, audit, list(
                    replay(audit, sequence, entry_state)
                )

    passthrough = segments.drop("symbols")
    with_boundaries = segments.join(boundaries, "first", "left").fillna(
        {"entry": START}
    )
    schema = StructType([*passthrough.schema, *StructType.fromDDL(_REPAIR_SCHEMA)])
    return _map_records(
        with_boundaries.select("symbols", "entry", "exit", *passthrough.columns),
        compute_repairs,
        schema,
    )


def _apply_edits(solved: DataFrame, numbered: DataFrame) -> DataFrame:
    """Apply the edit steps to the source turns. Each step references a single ``place``, so the join has no hot keys."""
    sizes = solved.select("id", "first", F.size("steps").alias("size"))
    offsets = sizes.select(
        "first", (F.sum("size").over(_segment_window()) - F.col("size")).alias("offset")
    )
    steps = solved.join(offsets, "first").select(
        "id", "first", "offset", F.posexplode("steps")
    )
    edits = stage(
        steps.selectExpr(
            "id",
            "offset + pos AS turn",
            "first + col.used AS place",
            "col.edit",
            "col.role",
        )
    )

    source_turns = numbered.selectExpr(
        "place", "turn AS source_turn", "role AS source_role", "text"
    )
    retained = source_turns.join(edits.where("edit != 'I'"), "place")
    output_cols = (
        "id",
        "turn",
        "coalesce(role, source_role) AS role",
        "text",
        "edit",
        "source_turn",
    )
    inserted = edits.where("edit = 'I'").selectExpr(
        "id", "turn", "role", "''", "edit", "NULL"
    )
    return retained.selectExpr(*output_cols).union(inserted)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def _batch_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Group a task's segments into batches that each share a grammar. The first column must hold the symbols."""
    segment_batch, num_turns = [], 0
    for segment in _iter_records(batches):
        segment_batch.append(segment)
        if (num_turns := num_turns + len(segment[0])) >= MAX_TURNS_PER_GRAMMAR:
            yield segment_batch
            segment_batch, num_turns = [], 0
    yield segment_batch


def _map_records(
    df: DataFrame, func: Callable[[Iterator], Iterator[tuple]], schema: StructType
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields tuples instead of record batches."""
    record_type = pa.struct(to_arrow_schema(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = func(batches)
        while chunk := list(islice(records, RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(map(tuple, chunk), record_type)
            )

    return df.mapInArrow(map_batches, schema)
