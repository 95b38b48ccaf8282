"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.plain_repair import (
    brute_force_repair,
    reference_violations,
    reference_report,
)
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, sorted_rows, rows
from varve.llm.conversations import TurnColumns, repair_conversations, hash_transcripts
from varve.llm.queries import repaired_conversations
from varve.llm.re_pair import compress
from varve.llm.transfer import (
    END_SYMBOL,
    START,
    TERMINALS,
    EditCosts,
    iter_leaves,
    compute_transfer_matrices,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["system", "user", "assistant", "?"]


def solve(turns, costs=EditCosts()):
    sequence = bytes(
        [
            *[
                TERMINALS.index((role[0], violation))
                for (role, _), violation in zip(turns, reference_violations(turns))
            ],
            END_SYMBOL,
        ]
    )
    ((_, cost, rope),) = compute_transfer_matrices([sequence], costs)[sequence][START]
    return cost, "".join(iter_leaves(rope))


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=30), max_size=6))
def test_compression_is_lossless_and_replaces_most_frequent_pair_first(sequences):
    rules, roots = compress(sequences, 3)
    expansions = [[0], [1], [2]]
    for left, right in rules:
        expansions.append(expansions[left] + expansions[right])
    assert [expansions[root] for root in roots] == sequences
    pair_counts = Counter(pair for sequence in sequences for pair in pairwise(sequence))
    assert not rules or pair_counts[rules[0]] == max(pair_counts.values())


def test_rules_are_shared_within_and_between_sequences():
    assert len(compress([[0, 1] * 4_096], 2).rules) == 13
    assert (
        len(
            compress([[2, *[0, 1] * num_pairs] for num_pairs in range(1, 100)], 3).rules
        )
        < 250
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(ROLES), st.text("ab. ", max_size=4)), max_size=14
    ),
    st.sampled_from(
        [
            EditCosts(),
            EditCosts(1, 1, 1, 0),
            EditCosts(3, 9, 1, 2),
            EditCosts(2, 2, 2, 2),
        ]
    ),
)
def test_transfer_matrices_match_brute_force_cost_and_audit(turns, costs):
    assert solve(turns, costs) == brute_force_repair(turns, costs)[:2]


@pytest.mark.parametrize("roles", ["s", "u", "au", "su", "uu", "aas"])
def test_audit_is_optimal_among_all_edit_sequences(roles):
    def compute_cost(audit):
        repaired, remaining = "", list(roles)
        for edit in audit:
            original_role = "" if edit == "I" else remaining.pop(0)
            repaired += {"D": "", "K": original_role}.get(
                edit, "a" if repaired.endswith("u") else "u"
            )
        return (
            sum(map("KIRD".index, audit))
            if re.fullmatch("(s?(ua)+)?", repaired)
            else 99
        )

    audits = [
        "".join(edits)
        for length in range(8)
        for edits in product("DIKR", repeat=length)
    ]
    best = min(
        (compute_cost(audit), audit)
        for audit in audits
        if len(audit) - audit.count("I") == len(roles)
    )
    assert (
        solve(
            [(role, f"{position}.") for position, role in enumerate(roles)],
            EditCosts(2, 3, 1, 0),
        )
        == best
    )


@pytest.mark.parametrize("segment_turns", [16_384, 3])
def test_edge_cases_match_reference_regardless_of_segment_size(
    spark, as_if_large, segment_turns
):
    rng = random.Random(4)
    roles = [*ROLES[:3] * 3, "agent", "User", "tool", "", " ", None]
    texts = [
        None,
        "",
        " \t\x0b",
        "\xa0",
        "cut",
        "é!",
        "Yes. \n",
        "Why?",
        "a.b",
        *[f"Fine {n}." for n in range(20)],
    ]
    records = [
        (
            conv_id,
            rng.choice([None, *range(-2, 2 * length)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id, length in [
            (None, 5),
            (-1, 300),
            *[(n, rng.randint(1, 9)) for n in range(120)],
        ]
        for _ in range(length)
    ]
    records += [*records[:20], *[(200, 0, "user", "Again.")] * 400]
    records += [
        (201, 0, "user", "long " * 1_000_000 + "."),
        (201, 1, "assistant", "Yes."),
    ]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in records:
        conversations[conv_id].append((turn, role or "", text or ""))
    expected = {
        conv_id: reference_report(turns) for conv_id, turns in conversations.items()
    }

    conflicting_columns = {
        name: F.lit(1)
        for name in ("place", "first", "digest", "edit", "audit", "spread", "_slices")
    }
    turns_df = (
        with_conflicting_columns(create_df(spark, TURNS_SCHEMA, records))
        .withColumns(conflicting_columns)
        .repartition(5)
    )
    repair = repair_conversations(turns_df, segment_turns=segment_turns)
    assert rows(repair.report()) == sorted_rows(
        (conv_id, *report[:-1]) for conv_id, report in expected.items()
    )
    assert rows(repair.turns, *TurnColumns()) == sorted_rows(
        (conv_id, turn_number, *turn)
        for conv_id, report in expected.items()
        for turn_number, turn in enumerate(report[-1])
    )
    transcripts = {
        conv_id: "\n".join(map(":".join, report[-1]))
        for conv_id, report in expected.items()
        if report[-1]
    }
    digests = [
        (conv_id, sha256(text.encode()).hexdigest())
        for conv_id, text in transcripts.items()
    ]
    assert rows(hash_transcripts(repair.turns)) == sorted_rows(digests)


def test_low_insert_cost_fills_missing_turns_with_custom_column_names(spark):
    records = [("c", 3, "assistant", "Hello."), ("c", 7, "user", "Hi.")]
    turns_df = create_df(spark, "chat string, n int, who string, said string", records)
    repair = repair_conversations(
        turns_df, EditCosts(9, 9, 1), TurnColumns(*turns_df.columns)
    )
    assert rows(repair.turns) == [
        ("c", 0, "user", "", "I", None),
        ("c", 1, "assistant", "Hello.", "K", 3),
        ("c", 2, "user", "Hi.", "K", 7),
        ("c", 3, "assistant", "", "I", None),
    ]
    assert rows(repair.report(with_audit=False), "chat", "gaps", "cost") == [
        ("c", 3, 2)
    ]


@pytest.mark.parametrize(
    ("turn", "text"), [("id", "id || '.'"), ("NULL", "id || '.'"), ("0", "'Same.'")]
)
def test_large_conversation_is_distributed_across_tasks(spark, turn, text):
    select_exprs = (
        "0 AS conv_id",
        f"{turn} AS turn",
        "'user' AS role",
        f"{text} AS text",
    )
    repair = repair_conversations(
        spark.range(0, 24_000, numPartitions=16).selectExpr(*select_exprs)
    )
    turns_per_task_df = repair.segments.groupBy(F.shiftright("first", 33)).agg(
        F.sum(F.length("initials")).alias("turns")
    )
    assert max(rows(turns_per_task_df, "turns")) < (8_000,)
    assert rows(repair.report(), "audit") == [
        ("D" * 24_000 if turn == "0" else "KR" * 12_000,)
    ]


def test_repaired_sample_conversations_are_well_formed(spark, tiny_dir):
    role_sequences = defaultdict(str)
    for conv_id, _, role in rows(
        repaired_conversations(spark, tiny_dir), "conv_id", "turn", "role"
    ):
        role_sequences[conv_id] += role[0]
    assert role_sequences and all(
        re.fullmatch("s?(ua)+", sequence) for sequence in role_sequences.values()
    )


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(create_df(spark, TURNS_SCHEMA, []))
    assert (
        rows(repair.report())
        == rows(repair.turns)
        == rows(hash_transcripts(repair.turns))
        == []
    )
