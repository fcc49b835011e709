"""Stamps of a stream never go back, not even where the clock does."""

import datetime as dt

from helpers import log_frame, reading, sensor

from halfstep import session
from halfstep.streaming import averaging_stream as avs
from halfstep.streaming import stamping


def test_stamps_after_a_restart_on_a_slow_clock(spark):
    session.use_rocksdb_state(spark)
    base, run = session.scratch_path(spark, "stamps"), avs.new_run(spark, "stamping")
    paths = [f"{base}/readings", f"{base}/sensors"]
    ahead = dt.datetime.now(dt.timezone.utc).replace(microsecond=0) + dt.timedelta(days=1)
    for k in range(2):
        log_frame(spark, [reading(s, "a", 1, 1.0) for s in (10 * k + 1, 10 * k + 2, 1)] + [(10 * k + 3, ahead, "broken")]).write.mode("append").parquet(paths[0])
        log_frame(spark, [sensor(10 * k + 4, "a", None, True, None)]).write.mode("append").parquet(paths[1])
        stamping.start_stamping(spark, *paths, run, not_before=None if k else ahead).awaitTermination()
    rows = stamping.stamped(spark, run).selectExpr("seq", "kind", "id", "unix_seconds(ingest_ts) as at").collect()
    assert sorted(r[:3] for r in rows) == [(1, "reading", "a"), (2, "reading", "a"), (4, "sensor", "a"), (11, "reading", "a"), (12, "reading", "a"), (14, "sensor", "a")]
    assert all(r.at >= ahead.timestamp() for r in rows)
