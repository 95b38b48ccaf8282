import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, sorted_rows, create_raw_df, rows, write_raw
from varve.jobs.graph import (
    deduplicate_box_scores,
    load_game_edges,
    player_pairs,
    publish_graph,
    rebuild_graph,
    rebuild_team_vertices,
)
from varve.operators.components import find_components_by_group
from varve.operators.quality import ConstraintError
from varve.plans.graph import teammate_components
from varve.sources.tables import replace_table


@pytest.fixture
def details(spark):
    columns = ("game_id", "player_id", "team_id", "team_abbreviation", "pts")
    box_scores = [
        (10, 1, 100, "AAA", 5.0),
        (10, 1, 200, "BBB", 4.0),
        (10, 2, 100, "AAA", None),
        (11, 1, 100, "AAA", 7.0),
        (11, 2, 200, "BBB", 9.0),
        (12, 1, None, None, 1.0),
        (12, 2, None, None, 1.0),
        (None, 3, 100, "AAA", 1.0),
    ]
    return create_raw_df(
        spark,
        "game_details",
        [dict(zip(columns, row), player_name="Namesake") for row in box_scores],
    )


@pytest.fixture
def graph_tables(spark, database, details):
    tables = f"{database}.vertices", f"{database}.edges"
    teams = create_raw_df(spark, "teams", [{"line_no": 1, "team_id": 100}])
    games = create_raw_df(spark, "games", [{"game_id": 10}])
    rebuild_graph(teams, games, details, *tables)
    return tables


def test_team_vertex_takes_all_properties_from_first_source_row(spark, database):
    teams = [
        (2, 1, "HVN", "Bad Herons", "Havenport", "Quay Hall", 1900),
        (1, 1, "HVN", "Herons", "Havenport", None, 1900),
    ]
    replace_table(create_raw_df(spark, "teams", teams), f"{database}.teams")
    rebuild_team_vertices(spark, f"{database}.teams", f"{database}.vertices")
    (vertex,) = spark.table(f"{database}.vertices").collect()
    assert (vertex.identifier, vertex.type) == (1, "team")
    assert vertex.properties == {
        "abbreviation": "HVN",
        "nickname": "Herons",
        "city": "Havenport",
        "arena": None,
        "year_founded": "1900",
    }


def test_two_players_can_be_both_teammates_and_opponents(details):
    assert rows(player_pairs(deduplicate_box_scores(details))) == [
        (2, 1, "plays_against", 2, 10, 8),
        (2, 1, "shares_team", 1, None, 5),
    ]


def test_reloading_game_edges_preserves_other_edge_types(spark, details, graph_tables):
    _, edges_table = graph_tables
    before = rows(spark.table(edges_table))
    load_game_edges(details, edges_table)
    assert rows(spark.table(edges_table)) == before
    assert len(rows(spark.table(edges_table).select("edge_type").distinct())) == 4


def test_graph_with_constraint_violation_is_not_published(spark, graph_tables):
    vertices, edges = (spark.table(name) for name in graph_tables)
    before = rows(vertices), rows(edges)
    for invalid_graph in [
        (vertices.union(vertices.limit(1)), edges),
        (vertices.replace("game", "match", "type"), edges),
        (
            vertices,
            edges.withColumn(
                "subject_identifier", F.nullif("subject_identifier", F.lit("2"))
            ),
        ),
        (vertices, edges.replace("plays_on", "coaches", "edge_type")),
    ]:
        with pytest.raises(ConstraintError):
            publish_graph(*invalid_graph, *graph_tables)
    assert tuple(rows(spark.table(name)) for name in graph_tables) == before


def reference_components(memberships):
    component_by_member = {member: {member} for member, _ in memberships}
    members_by_group = defaultdict(set)
    for member, group in memberships:
        if group is not None:
            members_by_group[group].add(member)
    for members in members_by_group.values():
        merged = set().union(*(component_by_member[member] for member in members))
        component_by_member.update(dict.fromkeys(merged, merged))
    return sorted_rows(
        (member, min(component), len(component))
        for member, component in component_by_member.items()
    )


def test_connected_components_handle_long_chain_hub_and_isolated_vertices(spark):
    rng = random.Random(9)
    chain = [
        (link + offset, f"link {link}") for link in range(150) for offset in (0, 1)
    ]
    hub = [
        (member, f"spoke {spoke}")
        for spoke in range(1001, 1100)
        for member in (2**62, spoke)
    ]
    random_memberships = [
        (-rng.randrange(1, 200), f"club {rng.randrange(150)}") for _ in range(220)
    ]
    memberships = [
        *chain,
        *hub,
        *random_memberships,
        (5000, None),
        (5001, None),
        (5002, "solo"),
        (0, None),
    ]
    components = find_components_by_group(
        create_df(spark, "member bigint, club string", memberships), "member", ["club"]
    )
    assert rows(components) == reference_components(memberships)


def test_teammate_components_link_only_deduplicated_rows_with_non_null_team(
    spark, tmp_path
):
    columns = ("game_id", "player_id", "team_abbreviation", "pts")
    box_scores = [
        *[
            (1, 5, "AAA", 1.0),
            (1, 6, "AAA", None),
            (2, 6, "BBB", 1.0),
            (2, 4, "BBB", 1.0),
        ],
        *[(1, 7, "AAA", 1.0), (1, 7, "aaa", 2.0)],
        *[
            (1, 8, None, 1.0),
            (1, 9, None, 1.0),
            (None, 1, "AAA", 1.0),
            (1, None, "AAA", 1.0),
        ],
    ]
    data_dir = write_raw(
        spark, tmp_path, game_details=[dict(zip(columns, row)) for row in box_scores]
    )
    connected = [(player, 4, 3) for player in (4, 5, 6)]
    isolated = [(player, player, 1) for player in (7, 8, 9)]
    assert rows(teammate_components(spark, data_dir)) == connected + isolated
