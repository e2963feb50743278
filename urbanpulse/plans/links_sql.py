"""Reference SQL (DuckDB dialect) for the link jobs, over the raw tables."""

# Every current_location reading typed: tick text and nodeID truncated to
# whole numbers, junk as null.
HISTORY_PINGS_SQL = """
SELECT uuid,
       try_cast(trunc(try_cast(trim(p.tick) AS DOUBLE)) AS BIGINT) AS tick,
       try_cast(trunc(p.nodeID) AS BIGINT) AS node_id,
       p.lat AS lat, p.lon AS lon,
       coalesce(try_strptime(trim(p.date), '%Y-%m-%dT%H:%M:%SZ'),
                try_strptime(trim(p.date), '%Y-%m-%d %H:%M:%S')) AS date
FROM (SELECT uuid, unnest(capabilities.current_location) AS p FROM ping_resources)
"""

STORE_VEHICLE_PINGS_SQL = f"SELECT uuid, tick, node_id, date, lat, lon FROM ({HISTORY_PINGS_SQL})"

UNIQUE_LINKS_SQL = """
SELECT link_id, from_node, to_node, length, freespeed, capacity, permlanes, modes
FROM road_links
QUALIFY row_number() OVER (PARTITION BY from_node, to_node ORDER BY link_id DESC) = 1
"""

_COMPLETE = f"SELECT * FROM ({HISTORY_PINGS_SQL}) WHERE tick IS NOT NULL AND node_id IS NOT NULL"


def _hops(pings_sql: str) -> str:
    return f"""
SELECT * FROM (
  SELECT uuid,
         lag(tick) OVER w AS from_tick, lag(node_id) OVER w AS from_node,
         tick AS to_tick, node_id AS to_node
  FROM ({pings_sql})
  WINDOW w AS (PARTITION BY uuid ORDER BY tick, node_id)
) WHERE from_tick IS NOT NULL
"""


def _speeds(pings_sql: str) -> str:
    return f"""
SELECT h.uuid, h.from_tick, h.from_node, h.to_tick, h.to_node, l.link_id, l.length,
       h.to_tick - h.from_tick AS tick_diff, l.length / (h.to_tick - h.from_tick) AS speed
FROM ({_hops(pings_sql)}) h JOIN ({UNIQUE_LINKS_SQL}) l
  ON h.from_node = l.from_node AND h.to_node = l.to_node
WHERE h.to_tick - h.from_tick > 0
"""


def _bands(speeds_sql: str) -> str:
    return f"""
WITH s AS ({speeds_sql}),
c AS (SELECT link_id, count(*) AS hop_count, median(speed) AS median, avg(speed) AS mean
      FROM s GROUP BY link_id),
d AS (SELECT s.link_id, 1.4826 * median(abs(s.speed - c.median)) AS mad
      FROM s JOIN c USING (link_id) GROUP BY s.link_id)
SELECT link_id, CAST(hop_count AS BIGINT) AS hop_count, median, mean, mad,
       median - 3 * mad AS lower_threshold, median + 3 * mad AS upper_threshold
FROM c JOIN d USING (link_id)
"""


LINK_HOP_SPEEDS_SQL = _speeds(_COMPLETE)

TRAIN_LINK_THRESHOLDS_SQL = _bands(LINK_HOP_SPEEDS_SQL)

VEHICLE_TRAJECTORIES_SQL = f"""
SELECT uuid, list({{'tick': tick, 'node_id': node_id}} ORDER BY tick, node_id) AS trajectory
FROM ({_COMPLETE}) GROUP BY uuid
"""

HOP_COORDINATES_SQL = f"""
SELECT uuid, from_tick, from_node, from_lat, from_lon, to_tick, to_node, to_lat, to_lon FROM (
  SELECT uuid,
         lag(tick) OVER w AS from_tick, lag(node_id) OVER w AS from_node,
         lag(lat) OVER w AS from_lat, lag(lon) OVER w AS from_lon,
         tick AS to_tick, node_id AS to_node, lat AS to_lat, lon AS to_lon,
         row_number() OVER w AS n
  FROM ({_COMPLETE})
  WINDOW w AS (PARTITION BY uuid ORDER BY tick, node_id, lat NULLS LAST, lon NULLS LAST)
) WHERE n > 1
"""

ORDER_PINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY tick NULLS LAST, uuid NULLS LAST, node_id NULLS LAST,
                          lat NULLS LAST, lon NULLS LAST) AS position,
       uuid, tick, node_id, lat, lon
FROM ({HISTORY_PINGS_SQL})
"""

LINK_SPEED_SAMPLES_SQL = f"""
SELECT link_id, CAST(count(*) AS BIGINT) AS hop_count, median(speed) AS median, avg(speed) AS mean,
       list(speed ORDER BY speed) AS samples
FROM ({LINK_HOP_SPEEDS_SQL}) GROUP BY link_id
"""

LINK_SAMPLE_DEVIATIONS_SQL = f"""
SELECT link_id, median, list_transform(samples, lambda x: abs(x - median)) AS deviations
FROM ({LINK_SPEED_SAMPLES_SQL})
"""

HOLDOUT_LINK_ANOMALIES_SQL = f"""
WITH s AS ({LINK_HOP_SPEEDS_SQL}),
b AS ({_bands("SELECT * FROM s WHERE to_tick < 1728000")})
SELECT s.uuid, s.from_tick, s.from_node, s.to_tick, s.to_node, s.link_id, s.speed,
       b.lower_threshold, b.upper_threshold,
       CASE WHEN b.lower_threshold IS NULL THEN NULL
            ELSE s.speed > b.upper_threshold OR s.speed < b.lower_threshold END AS is_anomaly
FROM s LEFT JOIN b USING (link_id)
WHERE s.to_tick >= 1728000
"""

ROLLING_THRESHOLD_BACKTEST_SQL = f"""
WITH s AS (SELECT *, CAST(floor(to_tick / 86400) AS BIGINT) AS day FROM ({LINK_HOP_SPEEDS_SQL})),
t AS (SELECT DISTINCT link_id, day FROM s WHERE day >= 1),
e AS (SELECT t.link_id, t.day, s.speed FROM t JOIN s ON s.link_id = t.link_id AND s.day < t.day),
c AS (SELECT link_id, day, median(speed) AS median FROM e GROUP BY ALL),
d AS (SELECT e.link_id, e.day, 1.4826 * median(abs(e.speed - c.median)) AS mad
      FROM e JOIN c USING (link_id, day) GROUP BY ALL),
b AS (SELECT link_id, day, median - 3 * mad AS lower_threshold, median + 3 * mad AS upper_threshold
      FROM c JOIN d USING (link_id, day))
SELECT s.day, s.uuid, s.from_tick, s.from_node, s.to_tick, s.to_node, s.link_id, s.speed,
       b.lower_threshold, b.upper_threshold,
       CASE WHEN b.lower_threshold IS NULL THEN NULL
            ELSE s.speed > b.upper_threshold OR s.speed < b.lower_threshold END AS is_anomaly
FROM s LEFT JOIN b USING (link_id, day)
WHERE s.day >= 1
"""

# Live pings: JSON fields as text, then whole numbers; incomplete pings out.
LIVE_PINGS_SQL = """
SELECT uuid, tick, node_id FROM (
  SELECT json_extract_string(j, '$.uuid') AS uuid,
         try_cast(trunc(try_cast(trim(json_extract_string(j, '$.tick')) AS DOUBLE)) AS BIGINT) AS tick,
         try_cast(trunc(try_cast(trim(json_extract_string(j, '$.nodeID')) AS DOUBLE)) AS BIGINT) AS node_id
  FROM (SELECT try_cast(value AS JSON) AS j FROM ping_messages)
  WHERE json_valid(CAST(j AS VARCHAR)) AND json_type(j) = 'OBJECT'
) WHERE uuid IS NOT NULL AND tick IS NOT NULL AND node_id IS NOT NULL
"""

BATCH_LINK_ANOMALIES_SQL = f"""
WITH s AS ({_speeds(LIVE_PINGS_SQL)}),
b AS ({TRAIN_LINK_THRESHOLDS_SQL})
SELECT s.uuid, s.from_tick, s.from_node, s.to_tick, s.to_node, s.link_id, s.length, s.tick_diff,
       s.speed, b.lower_threshold, b.upper_threshold,
       CASE WHEN b.lower_threshold IS NULL THEN NULL
            ELSE s.speed > b.upper_threshold OR s.speed < b.lower_threshold END AS is_anomaly
FROM s LEFT JOIN b USING (link_id)
"""

LINK_HOUR_THRESHOLDS_SQL = f"""
WITH s AS (SELECT *, CAST(floor((to_tick % 86400) / 3600) AS INTEGER) AS hour FROM ({LINK_HOP_SPEEDS_SQL})),
c AS (SELECT link_id, hour, count(*) AS hop_count, median(speed) AS median, avg(speed) AS mean
      FROM s GROUP BY ALL),
d AS (SELECT s.link_id, s.hour, 1.4826 * median(abs(s.speed - c.median)) AS mad
      FROM s JOIN c USING (link_id, hour) GROUP BY ALL)
SELECT link_id, hour, CAST(hop_count AS BIGINT) AS hop_count, median, mean, mad,
       median - 3 * mad AS lower_threshold, median + 3 * mad AS upper_threshold
FROM c JOIN d USING (link_id, hour)
"""
