"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from halfstep.plans import message_reports as msg
from halfstep.plans import reference_sql as sql
from halfstep.plans import sensor_reports as rep
from halfstep.plans import sensor_watch as watch
from halfstep.plans import snapshot_jobs as snap
from halfstep.plans import stream_jobs as stream

CASES = [
    (msg.decode_readings, sql.DECODED_READINGS),
    (msg.decode_sensors, sql.DECODED_SENSORS),
    (msg.merge_streams, sql.MERGED_EVENTS),
    (msg.latest_sensors, sql.LATEST_CONFIGURATION),
    (rep.sensor_config_intervals, sql.CONFIGURATION_INTERVALS),
    (rep.filter_enabled, sql.ENABLED_AT_ARRIVAL),
    (rep.enrich_readings, sql.LABELLED_AT_ARRIVAL),
    (msg.filter_enabled_latest, sql.ENABLED_IN_LATEST),
    (msg.enrich_latest, sql.LABELLED_BY_LATEST),
    (rep.labelled_averages_frame, sql.LABELLED_RUNNING_AVERAGES),
    (rep.average_state, sql.FINAL_AVERAGES),
    (rep.reading_disposition, sql.DISPOSITION_OF_READINGS),
    (rep.disposition_counts, sql.DISPOSITION_COUNTS_PER_SENSOR),
    (rep.arrival_lag_stats, sql.ARRIVAL_LAG_PER_SENSOR),
    (msg.decode_summary, sql.LOG_QUALITY_SUMMARY),
    (msg.redelivered_messages, sql.REDELIVERED),
    (msg.resend_duplicates, sql.RESENT_READINGS),
    (msg.sensor_activity, sql.READING_ACTIVITY),
    (rep.config_change_counts, sql.CONFIGURATION_CHANGES),
    (rep.latest_join_disagreements, sql.ASOF_VERSUS_LATEST),
    (snap.load_snapshot, sql.SNAPSHOT_STATE),
    (snap.prune_averages, sql.LIVE_AVERAGES),
    (snap.prune_sensors, sql.LIVE_SENSORS),
    (snap.state_gc, sql.CLEANED_STATE),
    (snap.gc_preview, sql.RETIRED_IN_SNAPSHOT),
    (snap.snapshot_catalog, sql.SNAPSHOT_SIZES),
    (snap.stale_sensors, sql.SILENT_SINCE_SNAPSHOT),
    (snap.restore_from_snapshot, sql.RESTORED_RUN),
    (snap.bootstrap_averages, sql.RESTORED_RUN_AVERAGES_ONLY),
    (snap.bootstrap_sensors, sql.RESTORED_RUN_SENSORS_ONLY),
    (snap.gc_output_impact, sql.CLEANUP_IMPACT),
    (rep.daily_sensor_report, sql.DAILY_HISTORY),
    (snap.nan_poisoned_sensors, sql.NAN_AFTER_RESTORE),
    (rep.mixed_unit_sensors, sql.MIXED_UNIT_AVERAGES),
    (rep.running_average_composite, sql.RUNNING_AVERAGES_PER_UNIT),
    (rep.sensors_as_of, sql.CONFIGURATION_AT_MARK),
    (snap.take_snapshot, sql.STATE_AFTER_BOTH_LOGS),
    (msg.source_readings, sql.DISTINCT_READING_MESSAGES),
    (msg.source_sensors, sql.DISTINCT_SENSOR_MESSAGES),
    (snap.snapshot_diff, sql.SNAPSHOT_CHANGES),
    (msg.hot_sensors, sql.SENSORS_WITH_ONE_PERCENT),
    (rep.lag_quantiles, sql.LAG_QUANTILES_EXACT),
    (snap.snapshot_gc_cycle, sql.GC_CYCLE),
    (snap.nightly_snapshots, sql.NIGHTLY_CHANGES),
    (watch.silent_periods, sql.SILENT_FOR_A_DAY),
    (watch.spike_readings, sql.OUTLYING_READINGS),
    (watch.near_miss_ids, sql.MISTYPED_IDS),
    (stream.labelled_averages_stream, sql.LABELLED_RUNNING_AVERAGES),
    (stream.restore_stream_from_snapshot, sql.RESTORED_RUN),
    (stream.read_average_state, sql.FINAL_AVERAGES_BY_ID),
    (stream.read_sensor_state, sql.CONFIGURATION_BY_ID),
    (stream.restart_after_gc, sql.RESTORED_AFTER_CLEANUP),
    (stream.repair_poisoned_state, sql.RESTORED_AFTER_REPAIR),
    (stream.snapshot_stopped_stream, sql.STATE_AT_MARK),
    (stream.resume_from_checkpoint, sql.LABELLED_RUNNING_AVERAGES),
    (stream.upsert_sensor_table, sql.LATEST_CONFIGURATION_RECORD),
    (stream.upsert_latest_readings, sql.LATEST_RESULT_PER_SENSOR),
]
TABLES = ["reading_messages", "sensor_messages", "saved_sensors", "saved_averages",
          "snapshot_manifest", "retired_sensors"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def duck(request, data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    folder = f"{data_dir}/{request.param}"
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con, folder


@pytest.mark.parametrize("query,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, duck, query, statement):
    con, folder = duck
    expected = Counter(tuple(map(norm, r)) for r in con.execute(statement).fetchall())
    got = Counter(tuple(map(norm, r)) for r in query(spark, folder).collect())
    assert got == expected
