"""Approximate reports stay within their stated error of the exact answer."""

import duckdb

from halfstep.plans import message_reports as msg
from halfstep.plans import reference_sql as sql


def test_distinct_sensors_per_day_within_two_percent(spark, data_dir):
    folder = f"{data_dir}/odd"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("reading_messages", "sensor_messages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    exact = dict(con.execute(sql.DECODED_LOGS + """
        SELECT CAST(received_at AS DATE) AS day, count(DISTINCT id) FROM readings GROUP BY 1
    """).fetchall())
    got = {r["day"]: r["approx_ids"] for r in msg.distinct_sensors_per_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n
