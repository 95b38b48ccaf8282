"""Generate a synthetic dirty copy of the sample tables for tests, with skewed keys, nulls and duplicates."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from varve.sources.raw import SCHEMAS, get_raw_path

# Each of these columns is skewed by setting a third of its rows to a single value.
SKEWED_COLUMNS = {
    "web_events": ("user_id", "device_id"),
    "web_traffic": ("received_at", "payload"),
    "events": ("user_id",),
    "player_seasons": ("player_name",),
    "games": ("home_team_id",),
    "game_details": ("game_id", "player_id"),
    "actor_films": ("actorid",),
    "arena_matches": ("mapid",),
    "match_details": ("player_gamertag", "match_id"),
    "match_medals": ("match_id",),
}
UNIQUE_KEYS = {
    "web_traffic": ("message_id",),
    "ip_ranges": ("ip_from",),
    "teams": ("line_no",),
    "event_costs": ("rate_id",),
    "actor_films": ("actorid", "filmid"),
    "arena_matches": ("match_id",),
    "match_details": ("match_id", "player_gamertag"),
    "match_medals": ("match_id", "player_gamertag", "medal_id"),
}
NON_NULL_COLUMNS = {
    "web_traffic": ("received_at",),
    "ip_ranges": ("ip_to",),
    "events": ("event_id",),
    "event_costs": ("event_type", "valid_from"),
    "player_seasons": ("player_name", "season"),
    "games": ("game_id",),
}


def write_dirty_tables(source_dir: str, target_dir: str, seed: int = 1) -> None:
    rng = random.Random(seed)
    for table_name in SCHEMAS:
        table = pq.read_table(get_raw_path(source_dir, table_name))
        rows, key_columns = table.to_pylist(), UNIQUE_KEYS.get(table_name, ())
        for column in SKEWED_COLUMNS.get(table_name, ()):
            hot_value = rng.choice(
                [row[column] for row in rows if row[column] is not None]
            )
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = hot_value
        for column in table.column_names:
            if column not in key_columns + NON_NULL_COLUMNS.get(table_name, ()):
                for row in rng.sample(rows, len(rows) // 25):
                    row[column] = None
        if key_columns:
            rows = list(
                {
                    tuple(row[column] for column in key_columns): row for row in rows
                }.values()
            )
        else:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            get_raw_path(target_dir, table_name),
        )
