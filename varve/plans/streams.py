"""Plans that replay archived messages through the streaming jobs and return each sink's final contents."""

from pyspark.sql import DataFrame, SparkSession

from varve.jobs.streams import HIT_COLUMNS, process_hits, republish_hits
from varve.plans.messages import GEOLOCATED_HITS_CTE
from varve.scratch import create_scratch_database, new_scratch_path
from varve.sources.raw import read_raw
from varve.streaming.archive import archive_source
from varve.streaming.connectors import Folder, Table


def stream_processed_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of valid, geolocated hits. Invalid messages go to a quarantine table."""
    database = create_scratch_database(spark)
    sink = Table(f"{database}.processed_events")
    process_hits(
        spark,
        archive_source(data_dir, "web_traffic"),
        read_raw(spark, data_dir, "ip_ranges"),
        sink,
        quarantine=Table(f"{database}.quarantined_messages"),
        checkpoint=new_scratch_path(spark, "progress"),
    )
    return spark.table(sink.name)


STREAM_PROCESSED_EVENTS_JOB_SQL = f"""
    WITH {GEOLOCATED_HITS_CTE}
    SELECT message_id, ip, event_timestamp, referrer, host, url, geodata, country, state, city FROM located
"""


def stream_json_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish geolocated hits as JSON messages and read them back as a downstream consumer would."""
    sink = Folder(new_scratch_path(spark, "outgoing"), format="json")
    source = archive_source(data_dir, "web_traffic")
    ip_ranges = read_raw(spark, data_dir, "ip_ranges")
    republish_hits(
        spark, source, ip_ranges, sink, checkpoint=new_scratch_path(spark, "progress")
    )
    return spark.read.json(
        sink.path, ", ".join(f"{name} string" for name in (*HIT_COLUMNS, "geodata"))
    )


STREAM_JSON_REPUBLISH_SQL = f"""
    WITH {GEOLOCATED_HITS_CTE} SELECT ip, event_time AS event_timestamp, referrer, host, url, geodata FROM located
"""
