"""Reference SQL (DuckDB dialect) for the segment detectors.

Each statement states what a query returns over the raw ``segment_resources``
table; the tests run them next to the Spark jobs and compare.
"""

# Every edge_monitoring reading, typed: coordinates from padded text, dates
# of three shapes read as UTC, NaN speeds as null.
SEGMENT_READINGS_SQL = """
WITH raw AS (
  SELECT uuid, unnest(capabilities.edge_monitoring) AS r FROM segment_resources
)
SELECT uuid,
       coalesce(try_strptime(trim(r.date), '%Y-%m-%dT%H:%M:%S.%gZ'),
                try_strptime(trim(r.date), '%Y-%m-%dT%H:%M:%SZ'),
                try_strptime(trim(r.date), '%Y-%m-%d %H:%M:%S'),
                try_strptime(trim(r.date), '%Y-%m-%d')) AS date,
       r.ref_hour AS ref_hour,
       CASE WHEN isnan(r.avg_speed) THEN NULL ELSE r.avg_speed END AS avg_speed,
       try_cast(trim(r.origin.lat) AS DOUBLE) AS origin_lat,
       try_cast(trim(r.origin.lon) AS DOUBLE) AS origin_lon,
       try_cast(trim(r.destination.lat) AS DOUBLE) AS dest_lat,
       try_cast(trim(r.destination.lon) AS DOUBLE) AS dest_lon
FROM raw
"""

_KEYS_MATCH = """r.origin_lat IS NOT DISTINCT FROM s.origin_lat
   AND r.origin_lon IS NOT DISTINCT FROM s.origin_lon
   AND r.dest_lat IS NOT DISTINCT FROM s.dest_lat
   AND r.dest_lon IS NOT DISTINCT FROM s.dest_lon
   AND r.ref_hour IS NOT DISTINCT FROM s.ref_hour"""

SEGMENT_HOUR_THRESHOLDS_SQL = f"""
WITH readings AS ({SEGMENT_READINGS_SQL}),
centers AS (
  SELECT origin_lat, origin_lon, dest_lat, dest_lon, ref_hour,
         count(avg_speed) AS readings, median(avg_speed) AS median
  FROM readings GROUP BY ALL
),
spreads AS (
  SELECT s.origin_lat, s.origin_lon, s.dest_lat, s.dest_lon, s.ref_hour,
         1.4826 * median(abs(r.avg_speed - s.median)) AS mad
  FROM readings r JOIN centers s ON {_KEYS_MATCH}
  GROUP BY ALL
)
SELECT s.origin_lat, s.origin_lon, s.dest_lat, s.dest_lon, s.ref_hour,
       CAST(s.readings AS BIGINT) AS readings, s.median, d.mad,
       s.median - 3 * d.mad AS lower_threshold, s.median + 3 * d.mad AS upper_threshold
FROM centers s LEFT JOIN spreads d
  ON d.origin_lat IS NOT DISTINCT FROM s.origin_lat
 AND d.origin_lon IS NOT DISTINCT FROM s.origin_lon
 AND d.dest_lat IS NOT DISTINCT FROM s.dest_lat
 AND d.dest_lon IS NOT DISTINCT FROM s.dest_lon
 AND d.ref_hour IS NOT DISTINCT FROM s.ref_hour
"""

MAD_SEGMENT_ANOMALIES_SQL = f"""
WITH readings AS ({SEGMENT_READINGS_SQL}),
bands AS ({SEGMENT_HOUR_THRESHOLDS_SQL})
SELECT r.uuid, r.date, CAST(day(r.date) AS INTEGER) AS day, r.ref_hour, r.avg_speed,
       r.origin_lat, r.origin_lon, r.dest_lat, r.dest_lon,
       s.median, s.mad, s.lower_threshold, s.upper_threshold,
       CASE WHEN r.avg_speed IS NULL OR s.lower_threshold IS NULL THEN NULL
            ELSE r.avg_speed > s.upper_threshold OR r.avg_speed < s.lower_threshold END
         AS is_anomaly
FROM readings r LEFT JOIN bands s ON {_KEYS_MATCH}
"""

SEGMENT_FLAG_COUNTS_SQL = f"""
SELECT is_anomaly, count(*) AS rows FROM ({MAD_SEGMENT_ANOMALIES_SQL}) GROUP BY is_anomaly
"""

SEGMENT_ANOMALY_RECORDS_SQL = f"""
SELECT [{{'lat': origin_lat, 'lng': origin_lon}}, {{'lat': dest_lat, 'lng': dest_lon}}] AS locations,
       ref_hour AS hour, strftime(date, '%Y-%m-%d') AS date, avg_speed
FROM ({MAD_SEGMENT_ANOMALIES_SQL}) WHERE is_anomaly
"""

SEGMENT_SIGMA_THRESHOLDS_SQL = f"""
SELECT origin_lat, origin_lon, dest_lat, dest_lon, ref_hour,
       CAST(count(avg_speed) AS BIGINT) AS readings, avg(avg_speed) AS mean,
       stddev_pop(avg_speed) AS stddev,
       avg(avg_speed) - 3 * stddev_pop(avg_speed) AS lower_threshold,
       avg(avg_speed) + 3 * stddev_pop(avg_speed) AS upper_threshold
FROM ({SEGMENT_READINGS_SQL}) GROUP BY ALL
"""

SIGMA_SEGMENT_ANOMALIES_SQL = f"""
WITH readings AS ({SEGMENT_READINGS_SQL}),
bands AS ({SEGMENT_SIGMA_THRESHOLDS_SQL})
SELECT r.uuid, r.date, CAST(day(r.date) AS INTEGER) AS day, r.ref_hour, r.avg_speed,
       r.origin_lat, r.origin_lon, r.dest_lat, r.dest_lon,
       s.mean, s.stddev, s.lower_threshold, s.upper_threshold,
       CASE WHEN r.avg_speed IS NULL OR s.lower_threshold IS NULL THEN NULL
            ELSE r.avg_speed > s.upper_threshold OR r.avg_speed < s.lower_threshold END
         AS is_anomaly
FROM readings r LEFT JOIN bands s ON {_KEYS_MATCH}
"""

# Only each resource's first reading; an empty list gives one row of nulls.
_FIRST_READINGS_SQL = """
WITH raw AS (
  SELECT uuid, capabilities.edge_monitoring[1] AS r FROM segment_resources
  WHERE capabilities.edge_monitoring IS NOT NULL
)
SELECT uuid,
       coalesce(try_strptime(trim(r.date), '%Y-%m-%dT%H:%M:%S.%gZ'),
                try_strptime(trim(r.date), '%Y-%m-%dT%H:%M:%SZ'),
                try_strptime(trim(r.date), '%Y-%m-%d %H:%M:%S'),
                try_strptime(trim(r.date), '%Y-%m-%d')) AS date,
       r.ref_hour AS ref_hour,
       CASE WHEN isnan(r.avg_speed) THEN NULL ELSE r.avg_speed END AS avg_speed,
       try_cast(trim(r.origin.lat) AS DOUBLE) AS origin_lat,
       try_cast(trim(r.origin.lon) AS DOUBLE) AS origin_lon,
       try_cast(trim(r.destination.lat) AS DOUBLE) AS dest_lat,
       try_cast(trim(r.destination.lon) AS DOUBLE) AS dest_lon
FROM raw
"""

SIGMA_FIRST_READING_ANOMALIES_SQL = SIGMA_SEGMENT_ANOMALIES_SQL.replace(
    SEGMENT_READINGS_SQL, _FIRST_READINGS_SQL)

STORE_SEGMENT_READINGS_SQL = f"""
SELECT uuid, date, CAST(date AS DATE) AS reading_date, CAST(day(date) AS INTEGER) AS day,
       ref_hour, avg_speed, origin_lat, origin_lon, dest_lat, dest_lon
FROM ({SEGMENT_READINGS_SQL})
"""

SEGMENT_DAY_FLAG_COUNTS_SQL = f"""
SELECT CAST(date AS DATE) AS reading_date, origin_lat, origin_lon, dest_lat, dest_lon,
       CAST(count(*) AS BIGINT) AS readings, CAST(count(avg_speed) AS BIGINT) AS with_speed,
       CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS flagged
FROM ({MAD_SEGMENT_ANOMALIES_SQL}) GROUP BY ALL
"""

SEGMENT_INCIDENTS_SQL = f"""
WITH hours AS (
  SELECT origin_lat, origin_lon, dest_lat, dest_lon,
         date_diff('day', DATE '1970-01-01', CAST(date AT TIME ZONE 'UTC' AS DATE)) * 24 + CAST(trunc(ref_hour) AS BIGINT) AS hour,
         count(*) AS readings, min(avg_speed) AS lo, max(avg_speed) AS hi
  FROM ({MAD_SEGMENT_ANOMALIES_SQL}) WHERE is_anomaly AND date IS NOT NULL AND ref_hour IS NOT NULL AND NOT isnan(ref_hour)
  GROUP BY ALL),
starts AS (
  SELECT *, CASE WHEN hour - 1 = lag(hour) OVER segment THEN 0 ELSE 1 END AS starts FROM hours
  WINDOW segment AS (PARTITION BY origin_lat, origin_lon, dest_lat, dest_lon ORDER BY hour)),
runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY origin_lat, origin_lon, dest_lat, dest_lon ORDER BY hour) AS run FROM starts)
SELECT origin_lat, origin_lon, dest_lat, dest_lon, to_timestamp(min(hour) * 3600) AS first_hour, to_timestamp(max(hour) * 3600) AS last_hour,
       max(hour) - min(hour) + 1 AS hours, CAST(sum(readings) AS BIGINT) AS readings, min(lo) AS min_speed, max(hi) AS max_speed
FROM runs GROUP BY origin_lat, origin_lon, dest_lat, dest_lon, run
"""
