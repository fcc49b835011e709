"""Reference SQL (DuckDB) stating what several queries return.

The statements run over the tables registered as views under their own
names (reading_messages, sensor_messages, saved_sensors, saved_averages,
snapshot_manifest, retired_sensors). They are a second, independent
statement of each query's result, used to test the Spark jobs.

``DECODED_LOGS`` is a common prefix: one row per distinct message of each
log, decoded under the strict rules (one JSON object, no NaN or Infinity,
no duplicate keys, integer timestamps within 64 bits).
"""

DECODED_LOGS = r"""
WITH rm AS (
  SELECT DISTINCT seq, received_at, payload FROM reading_messages
), rj AS (
  SELECT seq, received_at, payload, TRY_CAST(payload AS JSON) AS j FROM rm
), readings AS (
  SELECT seq, received_at, j->>'$.id' AS id,
         CAST(j->>'$.timestamp' AS BIGINT) AS "timestamp",
         CAST(j->>'$.value' AS DOUBLE) AS value
  FROM rj
  WHERE json_type(j) = 'OBJECT'
    AND json_type(j, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
    AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(j->>'$.timestamp' AS BIGINT) IS NOT NULL
    AND json_type(j, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND NOT regexp_matches(payload, '[:,\[]\s*-?(NaN|Infinity)')
    AND len(json_keys(j)) = len(list_distinct(json_keys(j)))
), sm AS (
  SELECT DISTINCT seq, received_at, payload FROM sensor_messages
), sj AS (
  SELECT seq, received_at, payload, TRY_CAST(payload AS JSON) AS j FROM sm
), sensors AS (
  SELECT seq, received_at, j->>'$.id' AS id, j->>'$.name' AS name,
         CAST(j->>'$.enabled' AS BOOLEAN) AS enabled, j->>'$.unit' AS unit
  FROM sj
  WHERE json_type(j) = 'OBJECT'
    AND json_type(j, '$.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
    AND json_type(j, '$.name') IN ('VARCHAR', 'NULL')
    AND json_type(j, '$.unit') IN ('VARCHAR', 'NULL')
    AND json_type(j, '$.enabled') = 'BOOLEAN'
    AND NOT regexp_matches(payload, '[:,\[]\s*-?(NaN|Infinity)')
    AND len(json_keys(j)) = len(list_distinct(json_keys(j)))
), in_force AS (
  SELECT r.seq, r.id, r."timestamp", r.value, r.received_at,
         c.seq IS NOT NULL AS has_config, c.enabled, c.unit, c.name
  FROM readings r ASOF LEFT JOIN sensors c ON r.id = c.id AND r.seq > c.seq
), accepted AS (
  SELECT * FROM in_force WHERE has_config AND enabled
), folded AS (
  SELECT seq, id, "timestamp", unit, name, received_at,
         list_reduce(list(value) OVER (PARTITION BY id ORDER BY seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                      lambda s, x: (x + s) / 2) AS value
  FROM accepted
)
"""

DECODED_READINGS = DECODED_LOGS + 'SELECT seq, id, "timestamp", value FROM readings'

DECODED_SENSORS = DECODED_LOGS + "SELECT seq, id, name, enabled, unit FROM sensors"

MERGED_EVENTS = DECODED_LOGS + """
SELECT seq, 'reading' AS kind, id, "timestamp", value,
       NULL::VARCHAR AS name, NULL::BOOLEAN AS enabled, NULL::VARCHAR AS unit FROM readings
UNION ALL
SELECT seq, 'sensor', id, NULL::BIGINT, NULL::DOUBLE, name, enabled, unit FROM sensors
"""

# arg_max skips NULL values, so whole records are picked as structs.
LATEST_CONFIGURATION = DECODED_LOGS + """
SELECT id, c.name, c.enabled, c.unit, c.seq, messages FROM (
  SELECT id, arg_max({'name': name, 'enabled': enabled, 'unit': unit, 'seq': seq}, seq) AS c,
         count(*) AS messages
  FROM sensors GROUP BY id)
"""

CONFIGURATION_INTERVALS = DECODED_LOGS + """
SELECT id, seq AS seq_from, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS seq_to,
       name, enabled, unit
FROM sensors
"""

ENABLED_AT_ARRIVAL = DECODED_LOGS + """
SELECT seq, id, "timestamp", value FROM in_force WHERE has_config AND enabled
"""

LABELLED_AT_ARRIVAL = DECODED_LOGS + """
SELECT seq, id, "timestamp", value, unit, name FROM in_force WHERE has_config
"""

ENABLED_IN_LATEST = DECODED_LOGS + """
SELECT r.seq, r.id, r."timestamp", r.value FROM readings r
WHERE r.id IN (SELECT id FROM sensors GROUP BY id
               HAVING arg_max({'enabled': enabled}, seq).enabled)
"""

LABELLED_BY_LATEST = DECODED_LOGS + """
SELECT r.seq, r.id, r."timestamp", r.value, l.unit, l.name
FROM readings r JOIN (SELECT id, c.unit, c.name FROM (
                        SELECT id, arg_max({'unit': unit, 'name': name}, seq) AS c
                        FROM sensors GROUP BY id)) l ON r.id = l.id
"""

LABELLED_RUNNING_AVERAGES = DECODED_LOGS + """
SELECT seq, id, "timestamp", value, unit, name FROM folded
"""

RUNNING_AVERAGES = DECODED_LOGS + "SELECT seq, id, value FROM folded"

FINAL_AVERAGES = DECODED_LOGS + """
SELECT id, arg_max(value, seq) AS value, max(seq) AS last_seq, count(*) AS readings
FROM folded GROUP BY id
"""

DISPOSITION_OF_READINGS = DECODED_LOGS + """
SELECT seq, id, CASE WHEN NOT has_config THEN 'unknown'
                     WHEN NOT enabled THEN 'disabled' ELSE 'accepted' END AS disposition
FROM in_force
UNION ALL
SELECT seq, NULL, 'rejected' FROM rm WHERE seq NOT IN (SELECT seq FROM readings)
"""

DISPOSITION_COUNTS_PER_SENSOR = DECODED_LOGS + """
SELECT id,
       count(*) FILTER (WHERE has_config AND enabled) AS accepted,
       count(*) FILTER (WHERE NOT has_config) AS unknown,
       count(*) FILTER (WHERE has_config AND NOT enabled) AS disabled,
       count(*) AS total
FROM in_force GROUP BY id
"""

ARRIVAL_LAG_PER_SENSOR = DECODED_LOGS + """
SELECT id, count(*) AS readings, min(lag_ms) AS min_lag_ms, max(lag_ms) AS max_lag_ms,
       CAST(sum(CAST(lag_ms AS HUGEINT)) AS DOUBLE) / count(*) AS mean_lag_ms
FROM (SELECT id, epoch_us(received_at) // 1000 - "timestamp" AS lag_ms FROM accepted)
GROUP BY id
"""

LOG_QUALITY_SUMMARY = DECODED_LOGS + """
SELECT 'readings' AS log, (SELECT count(*) FROM reading_messages) AS rows,
       (SELECT count(DISTINCT seq) FROM reading_messages) AS messages,
       (SELECT count(*) FROM readings) AS valid,
       (SELECT count(DISTINCT seq) FROM reading_messages) - (SELECT count(*) FROM readings) AS rejected,
       (SELECT count(*) FROM (SELECT seq FROM reading_messages GROUP BY seq HAVING count(*) > 1)) AS redelivered
UNION ALL
SELECT 'sensors', (SELECT count(*) FROM sensor_messages),
       (SELECT count(DISTINCT seq) FROM sensor_messages),
       (SELECT count(*) FROM sensors),
       (SELECT count(DISTINCT seq) FROM sensor_messages) - (SELECT count(*) FROM sensors),
       (SELECT count(*) FROM (SELECT seq FROM sensor_messages GROUP BY seq HAVING count(*) > 1))
"""

REDELIVERED = """
SELECT 'readings' AS log, seq, count(*) AS copies, min(received_at) AS received_at
FROM reading_messages GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'sensors', seq, count(*), min(received_at)
FROM sensor_messages GROUP BY seq HAVING count(*) > 1
"""

RESENT_READINGS = DECODED_LOGS + """
SELECT id, "timestamp", value, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM readings GROUP BY id, "timestamp", value HAVING count(*) >= 2
"""

READING_ACTIVITY = DECODED_LOGS + """
SELECT id, count(*) AS readings, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min(received_at, seq) AS first_received, arg_max(received_at, seq) AS last_received
FROM readings GROUP BY id
"""

CONFIGURATION_CHANGES = DECODED_LOGS + """
SELECT id, count(*) AS messages,
       count(*) FILTER (WHERE p_seq IS NOT NULL AND enabled IS DISTINCT FROM p_enabled) AS toggles,
       count(*) FILTER (WHERE p_seq IS NOT NULL AND name IS DISTINCT FROM p_name) AS renames,
       count(*) FILTER (WHERE p_seq IS NOT NULL AND unit IS DISTINCT FROM p_unit) AS unit_changes
FROM (SELECT *, lag(seq) OVER w AS p_seq, lag(enabled) OVER w AS p_enabled,
             lag(name) OVER w AS p_name, lag(unit) OVER w AS p_unit
      FROM sensors WINDOW w AS (PARTITION BY id ORDER BY seq))
GROUP BY id
"""

ASOF_VERSUS_LATEST = DECODED_LOGS + """
SELECT seq, id, asof_accepted, latest_accepted FROM (
  SELECT f.seq, f.id, coalesce(f.has_config AND f.enabled, false) AS asof_accepted,
         coalesce(l.enabled, false) AS latest_accepted,
         f.unit IS DISTINCT FROM l.unit OR f.name IS DISTINCT FROM l.name AS labels_differ
  FROM in_force f LEFT JOIN (
    SELECT id, c.enabled, c.unit, c.name FROM (
      SELECT id, arg_max({'enabled': enabled, 'unit': unit, 'name': name}, seq) AS c
      FROM sensors GROUP BY id)) l ON f.id = l.id)
WHERE asof_accepted <> latest_accepted OR (asof_accepted AND latest_accepted AND labels_differ)
"""

LATEST_COMPLETE = """
latest AS (SELECT snapshot_id, source_mark FROM snapshot_manifest
           WHERE status = 'complete' ORDER BY source_mark DESC LIMIT 1),
ss AS (SELECT DISTINCT s.* FROM saved_sensors s JOIN latest USING (snapshot_id)),
sa AS (SELECT DISTINCT a.* FROM saved_averages a JOIN latest USING (snapshot_id)),
state AS (
  SELECT coalesce(ss.id, sa.id) AS id, ss.id IS NOT NULL AS has_sensor, ss.name, ss.enabled,
         ss.unit, ss.last_seq AS sensor_seq, sa.id IS NOT NULL AS has_average,
         sa.value AS average, sa.last_seq AS average_seq
  FROM ss FULL OUTER JOIN sa ON ss.id = sa.id)
"""

SNAPSHOT_STATE = "WITH " + LATEST_COMPLETE + "SELECT * FROM state"

LIVE_AVERAGES = "WITH " + LATEST_COMPLETE + """
SELECT id, value, last_seq FROM sa WHERE id NOT IN (SELECT id FROM retired_sensors)
"""

LIVE_SENSORS = "WITH " + LATEST_COMPLETE + """
SELECT id, name, enabled, unit, last_seq FROM ss WHERE id NOT IN (SELECT id FROM retired_sensors)
"""

CLEANED_STATE = "WITH " + LATEST_COMPLETE + """
SELECT * FROM state WHERE id NOT IN (SELECT id FROM retired_sensors)
"""

RETIRED_IN_SNAPSHOT = "WITH " + LATEST_COMPLETE + """
SELECT s.id, s.has_sensor, s.enabled, s.has_average, r.retired_at
FROM state s JOIN (SELECT id, min(retired_at) AS retired_at FROM retired_sensors GROUP BY id) r
  ON s.id = r.id
"""

SNAPSHOT_SIZES = """
SELECT m.snapshot_id, m.parent_id, m.status, m.source_mark,
       coalesce(s.n, 0) AS sensors, coalesce(a.n, 0) AS averages, m.status = 'complete' AS loadable
FROM snapshot_manifest m
LEFT JOIN (SELECT snapshot_id, count(*) AS n FROM saved_sensors GROUP BY snapshot_id) s
  USING (snapshot_id)
LEFT JOIN (SELECT snapshot_id, count(*) AS n FROM saved_averages GROUP BY snapshot_id) a
  USING (snapshot_id)
"""

SILENT_SINCE_SNAPSHOT = DECODED_LOGS + ", " + LATEST_COMPLETE + """
SELECT s.id, s.has_sensor, s.enabled, s.has_average,
       s.id IN (SELECT id FROM retired_sensors) AS retired
FROM state s
WHERE s.id NOT IN (SELECT id FROM readings WHERE seq > (SELECT source_mark FROM latest))
  AND s.id NOT IN (SELECT id FROM sensors WHERE seq > (SELECT source_mark FROM latest))
"""

# A restart from the latest complete snapshot: saved configuration is in force
# from the mark on, saved averages seed the fold, only messages after the mark
# count. The four variants differ in which saved side seeds the run.
_RESTART = DECODED_LOGS + ", " + LATEST_COMPLETE + """,
mark AS (SELECT source_mark AS m FROM latest),
seed_cfg AS (SELECT (SELECT m FROM mark) AS seq, id, name, enabled, unit FROM {sensor_seed}),
seed_avg AS (SELECT id, value FROM {average_seed}),
cfg_after AS (
  SELECT seq, id, name, enabled, unit FROM sensors WHERE seq > (SELECT m FROM mark)
  UNION ALL SELECT * FROM seed_cfg),
r_after AS (SELECT * FROM readings WHERE seq > (SELECT m FROM mark)),
restart_accepted AS (
  SELECT r.seq, r.id, r."timestamp", r.value, c.unit, c.name
  FROM r_after r ASOF JOIN cfg_after c ON r.id = c.id AND r.seq > c.seq
  WHERE c.enabled),
restart_lists AS (
  SELECT seq, id, "timestamp", unit, name,
         list(value) OVER (PARTITION BY id ORDER BY seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS xs
  FROM restart_accepted),
restart_out AS (
  SELECT l.seq, l.id, l."timestamp",
         CASE WHEN a.id IS NULL THEN list_reduce(l.xs, lambda s, x: (x + s) / 2)
              ELSE list_reduce(l.xs, lambda s, x: (x + s) / 2, a.value) END AS value,
         l.unit, l.name
  FROM restart_lists l LEFT JOIN seed_avg a ON l.id = a.id)
"""

RESTORED_RUN = (_RESTART.format(sensor_seed="ss", average_seed="sa")
                + "SELECT * FROM restart_out")

RESTORED_RUN_AVERAGES_ONLY = (
    _RESTART.format(sensor_seed="(SELECT * FROM ss WHERE false)", average_seed="sa")
    + "SELECT * FROM restart_out")

RESTORED_RUN_SENSORS_ONLY = (
    _RESTART.format(sensor_seed="ss", average_seed="(SELECT * FROM sa WHERE false)")
    + "SELECT * FROM restart_out")

RESTORED_AFTER_CLEANUP = (
    _RESTART.format(sensor_seed="(SELECT * FROM ss WHERE id NOT IN (SELECT id FROM retired_sensors))",
                    average_seed="(SELECT * FROM sa WHERE id NOT IN (SELECT id FROM retired_sensors))")
    + "SELECT * FROM restart_out")

# The NaN test compares text: DuckDB prunes Parquet row groups by min/max
# statistics, which leave NaN out, so a pushed-down isnan() filter finds nothing.
NAN_AFTER_RESTORE = (_RESTART.format(sensor_seed="ss", average_seed="sa") + """
SELECT a.id, count(o.seq) AS accepted
FROM sa a LEFT JOIN restart_out o ON a.id = o.id
WHERE CAST(a.value AS VARCHAR) = 'nan'
GROUP BY a.id
""")

MIXED_UNIT_AVERAGES = DECODED_LOGS + """
SELECT id, count(DISTINCT coalesce(unit, '<null>')) + 0 AS units, count(*) AS rows,
       min(seq) FILTER (WHERE unit IS DISTINCT FROM first_unit) AS first_mixed_seq
FROM (SELECT *, first_value(unit) OVER (PARTITION BY id ORDER BY seq) AS first_unit FROM folded)
GROUP BY id
HAVING count(DISTINCT unit) + max(CASE WHEN unit IS NULL THEN 1 ELSE 0 END) > 1
"""

RUNNING_AVERAGES_PER_UNIT = DECODED_LOGS + """
SELECT seq, id, unit,
       list_reduce(list(value) OVER (PARTITION BY id, unit ORDER BY seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                   lambda s, x: (x + s) / 2) AS value
FROM accepted
"""

CONFIGURATION_AT_MARK = DECODED_LOGS + """,
mark AS (SELECT source_mark AS m FROM snapshot_manifest WHERE status = 'complete'
         ORDER BY source_mark DESC LIMIT 1)
SELECT id, c.name, c.enabled, c.unit, c.seq FROM (
  SELECT id, arg_max({'name': name, 'enabled': enabled, 'unit': unit, 'seq': seq}, seq) AS c
  FROM sensors WHERE seq <= (SELECT m FROM mark) GROUP BY id)
"""

STATE_AFTER_BOTH_LOGS = DECODED_LOGS + """,
cfg AS (SELECT id, c.name, c.enabled, c.unit, c.seq FROM (
  SELECT id, arg_max({'name': name, 'enabled': enabled, 'unit': unit, 'seq': seq}, seq) AS c
  FROM sensors GROUP BY id)),
av AS (SELECT id, arg_max(value, seq) AS average, max(seq) AS average_seq FROM folded GROUP BY id)
SELECT coalesce(cfg.id, av.id) AS id, cfg.id IS NOT NULL AS has_sensor, cfg.name, cfg.enabled,
       cfg.unit, cfg.seq AS sensor_seq, av.id IS NOT NULL AS has_average, av.average,
       av.average_seq
FROM cfg FULL OUTER JOIN av ON cfg.id = av.id
"""

DISTINCT_READING_MESSAGES = "SELECT DISTINCT seq, received_at, payload FROM reading_messages"

DISTINCT_SENSOR_MESSAGES = "SELECT DISTINCT seq, received_at, payload FROM sensor_messages"

SNAPSHOT_CHANGES = """
WITH ranked AS (SELECT snapshot_id, row_number() OVER (ORDER BY source_mark DESC) AS k
                FROM snapshot_manifest WHERE status = 'complete'),
state AS (
  SELECT coalesce(s.snapshot_id, a.snapshot_id) AS snapshot_id, coalesce(s.id, a.id) AS id,
         s.id IS NOT NULL AS has_sensor, s.name, s.enabled, s.unit,
         a.id IS NOT NULL AS has_average, a.value AS average
  FROM (SELECT DISTINCT snapshot_id, id, name, enabled, unit FROM saved_sensors) s
  FULL OUTER JOIN (SELECT DISTINCT snapshot_id, id, value FROM saved_averages) a
    ON a.snapshot_id = s.snapshot_id AND a.id = s.id),
new AS (SELECT * FROM state WHERE snapshot_id = (SELECT snapshot_id FROM ranked WHERE k = 1)),
old AS (SELECT * FROM state WHERE snapshot_id = (SELECT snapshot_id FROM ranked WHERE k = 2))
SELECT coalesce(n.id, o.id) AS id,
       CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM new n FULL OUTER JOIN old o ON n.id = o.id
WHERE o.id IS NULL OR n.id IS NULL
   OR n.has_sensor IS DISTINCT FROM o.has_sensor OR n.name IS DISTINCT FROM o.name
   OR n.enabled IS DISTINCT FROM o.enabled OR n.unit IS DISTINCT FROM o.unit
   OR n.has_average IS DISTINCT FROM o.has_average
   OR NOT (n.average IS NOT DISTINCT FROM o.average
           OR (isnan(n.average) AND isnan(o.average)))
"""

FINAL_AVERAGES_BY_ID = DECODED_LOGS + """
SELECT id, arg_max(value, seq) AS value FROM folded GROUP BY id
"""

CONFIGURATION_BY_ID = DECODED_LOGS + """
SELECT id, c.name, c.enabled, c.unit FROM (
  SELECT id, arg_max({'name': name, 'enabled': enabled, 'unit': unit}, seq) AS c
  FROM sensors GROUP BY id)
"""

LATEST_CONFIGURATION_RECORD = DECODED_LOGS + """
SELECT id, c.name, c.enabled, c.unit, c.seq FROM (
  SELECT id, arg_max({'name': name, 'enabled': enabled, 'unit': unit, 'seq': seq}, seq) AS c
  FROM sensors GROUP BY id)
"""

LATEST_RESULT_PER_SENSOR = DECODED_LOGS + """
SELECT id, r.seq, r."timestamp", r.value, r.unit, r.name FROM (
  SELECT id, arg_max({'seq': seq, 'timestamp': "timestamp", 'value': value,
                      'unit': unit, 'name': name}, seq) AS r
  FROM folded GROUP BY id)
"""

SENSORS_WITH_ONE_PERCENT = DECODED_LOGS + """,
total AS (SELECT count(*) AS n FROM readings)
SELECT id, count(*) AS approx_count, count(*) / (SELECT n FROM total) AS share
FROM readings GROUP BY id HAVING count(*) >= 0.01 * (SELECT n FROM total)
"""

# The k-th smallest lag with k = ceil(q * n), the exact answer the sketch approximates.
LAG_QUANTILES_EXACT = DECODED_LOGS + """
SELECT id, count(*) AS readings,
       list_sort(list(lag_ms))[greatest(1, CAST(ceil(0.5 * count(*)) AS BIGINT))] AS p50_lag_ms,
       list_sort(list(lag_ms))[greatest(1, CAST(ceil(0.99 * count(*)) AS BIGINT))] AS p99_lag_ms
FROM (SELECT id, epoch_us(received_at) // 1000 - "timestamp" AS lag_ms FROM accepted)
GROUP BY id
"""

# Run to the mark, keep the state there minus retired sensors, restart after it.
# The fold is causal, so the first phase is the full run's rows up to the mark.
GC_CYCLE = _RESTART.format(
    sensor_seed="""(SELECT id, c.name AS name, c.enabled AS enabled, c.unit AS unit FROM (
        SELECT id, arg_max({'name': name, 'enabled': enabled, 'unit': unit}, seq) AS c
        FROM sensors WHERE seq <= (SELECT source_mark FROM latest) GROUP BY id)
      WHERE id NOT IN (SELECT id FROM retired_sensors))""",
    average_seed="""(SELECT id, arg_max(value, seq) AS value FROM folded
      WHERE seq <= (SELECT source_mark FROM latest)
        AND id NOT IN (SELECT id FROM retired_sensors) GROUP BY id)""") + """
SELECT seq, id, "timestamp", value, unit, name FROM folded
WHERE seq <= (SELECT source_mark FROM latest)
UNION ALL
SELECT * FROM restart_out
"""

DAILY_HISTORY = DECODED_LOGS + """
SELECT i.id, CAST(rm.received_at AS DATE) AS day, count(f.seq) AS accepted, count(*) - count(f.seq) AS dropped,
       min(f.value) AS low, max(f.value) AS high, arg_max(f.value, f.seq) AS close,
       arg_max({'unit': f.unit, 'name': f.name}, f.seq).unit AS unit,
       arg_max({'unit': f.unit, 'name': f.name}, f.seq).name AS name
FROM in_force i JOIN (SELECT DISTINCT seq, received_at FROM reading_messages) rm USING (seq) LEFT JOIN folded f USING (seq)
GROUP BY i.id, day
"""

CLEANUP_IMPACT = f"""
WITH uncleaned AS ({RESTORED_RUN}), cleaned AS ({RESTORED_AFTER_CLEANUP})
SELECT u.id, count(*) FILTER (WHERE c.seq IS NULL) AS lost, count(*) FILTER (WHERE c.seq IS NOT NULL) AS changed,
       min(u.seq) AS first_seq
FROM uncleaned u LEFT JOIN cleaned c USING (seq)
WHERE c.seq IS NULL OR u.value IS DISTINCT FROM c.value
GROUP BY u.id
"""

# Text, not isfinite(): see NAN_AFTER_RESTORE.
RESTORED_AFTER_REPAIR = (_RESTART.format(
    sensor_seed="ss", average_seed="(SELECT * FROM sa WHERE CAST(value AS VARCHAR) NOT IN ('nan', 'inf', '-inf'))")
    + "SELECT * FROM restart_out")

STATE_AT_MARK = DECODED_LOGS + """,
mark AS (SELECT max(source_mark) AS p FROM snapshot_manifest WHERE status = 'complete'),
cfg AS (SELECT id, c.name, c.enabled, c.unit, c.seq FROM (
  SELECT id, arg_max({'name': name, 'enabled': enabled, 'unit': unit, 'seq': seq}, seq) AS c
  FROM sensors WHERE seq <= (SELECT p FROM mark) GROUP BY id)),
av AS (SELECT id, arg_max(value, seq) AS average, max(seq) AS average_seq
       FROM folded WHERE seq <= (SELECT p FROM mark) GROUP BY id)
SELECT coalesce(cfg.id, av.id) AS id, cfg.id IS NOT NULL AS has_sensor, cfg.name, cfg.enabled,
       cfg.unit, cfg.seq AS sensor_seq, av.id IS NOT NULL AS has_average, av.average,
       av.average_seq
FROM cfg FULL OUTER JOIN av ON cfg.id = av.id
"""

# Night by night: the state of every id after each night, compared with the night before.
NIGHTLY_CHANGES = DECODED_LOGS + """,
received AS (SELECT seq, CAST(received_at AS DATE) AS day FROM reading_messages
             UNION ALL SELECT seq, CAST(received_at AS DATE) FROM sensor_messages),
nights AS (SELECT day, max(max(seq)) OVER (ORDER BY day) AS mark FROM received GROUP BY day),
ids AS (SELECT id FROM sensors UNION SELECT id FROM folded),
here AS (SELECT day, mark, id FROM nights CROSS JOIN ids
         WHERE NOT EXISTS (FROM retired_sensors r WHERE r.id = ids.id AND CAST(r.retired_at AS DATE) <= day)),
state AS (SELECT h.day, h.id, s.seq IS NOT NULL AS has_sensor, s.name, s.enabled, s.unit, s.seq AS sensor_seq,
                 f.seq IS NOT NULL AS has_average, f.value AS average, f.seq AS average_seq
          FROM here h ASOF LEFT JOIN sensors s ON h.id = s.id AND h.mark >= s.seq
                      ASOF LEFT JOIN folded f ON h.id = f.id AND h.mark >= f.seq
          WHERE s.seq IS NOT NULL OR f.seq IS NOT NULL),
steps AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM nights)
SELECT steps.day, coalesce(n.id, o.id) AS id, n.id IS NULL AS removed, coalesce(n.has_sensor, false), n.name, n.enabled, n.unit, n.sensor_seq,
       coalesce(n.has_average, false), n.average, n.average_seq
FROM steps JOIN (SELECT day, id FROM state UNION SELECT s.day, id FROM steps s JOIN state ON state.day = s.before) k ON k.day = steps.day
LEFT JOIN state n ON n.day = steps.day AND n.id = k.id LEFT JOIN state o ON o.day = steps.before AND o.id = k.id
WHERE (n.sensor_seq, n.average_seq) IS DISTINCT FROM (o.sensor_seq, o.average_seq)
"""

SILENT_FOR_A_DAY = DECODED_LOGS + """,
times AS (SELECT seq, received_at FROM reading_messages UNION SELECT seq, received_at FROM sensor_messages),
toggles AS (SELECT seq, id, enabled, coalesce(lag(enabled) OVER (PARTITION BY id ORDER BY seq), false) AS was FROM sensors),
moments AS (SELECT seq, id, 'reading' AS kind FROM accepted
            UNION ALL SELECT seq, id, CASE WHEN enabled THEN 'enabled' ELSE 'disabled' END FROM toggles WHERE enabled <> was),
spans AS (SELECT seq, id, kind, received_at, lead(received_at) OVER w AS next_at, lead(kind) OVER w AS next_kind
          FROM moments JOIN times USING (seq) WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, seq, received_at, coalesce(next_at, newest), coalesce(next_kind, 'open')
FROM spans, (SELECT max(received_at) AS newest FROM times)
WHERE kind <> 'disabled' AND coalesce(next_at, newest) - received_at > INTERVAL 24 HOUR
"""

OUTLYING_READINGS = DECODED_LOGS + """,
middle AS (SELECT id, list_sort(list(value))[CAST(ceil(count(*) / 2) AS INT)] AS usual FROM accepted GROUP BY id),
far AS (SELECT seq, id, value, usual, CASE WHEN value = usual THEN 0 ELSE abs(value - usual) END AS distance FROM accepted JOIN middle USING (id)),
wide AS (SELECT id, list_sort(list(distance))[CAST(ceil(count(*) / 2) AS INT)] AS spread FROM far GROUP BY id)
SELECT seq, id, value, usual, spread FROM far JOIN wide USING (id) WHERE spread > 0 AND distance > 20 * spread
"""

MISTYPED_IDS = DECODED_LOGS + """,
configured AS (SELECT DISTINCT id FROM sensors),
stray AS (SELECT id FROM readings UNION SELECT id FROM retired_sensors EXCEPT SELECT id FROM configured)
SELECT s.id, c.id, (SELECT count(*) FROM readings r WHERE r.id = s.id), s.id IN (SELECT id FROM retired_sensors)
FROM stray s JOIN configured c
  ON translate(trim(s.id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(trim(c.id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""
