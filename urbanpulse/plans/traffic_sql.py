"""Reference SQL (DuckDB dialect) for the traffic jobs."""

from .links_sql import BATCH_LINK_ANOMALIES_SQL, HISTORY_PINGS_SQL, LINK_HOP_SPEEDS_SQL, LIVE_PINGS_SQL

TRIP_DEMAND_SQL = f"""
WITH p AS (SELECT DISTINCT uuid, tick, node_id FROM ({HISTORY_PINGS_SQL}) SEMI JOIN road_nodes USING (node_id)
           WHERE uuid IS NOT NULL AND tick IS NOT NULL),
s AS (SELECT *, coalesce(tick - lag(tick) OVER (PARTITION BY uuid ORDER BY tick, node_id) > 600, true) AS starts FROM p),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY uuid ORDER BY tick, node_id) AS trip FROM s),
t AS (SELECT uuid, trip, min(tick) AS t0, max(tick) AS t1, arg_min(node_id, (tick, node_id)) AS a, arg_max(node_id, (tick, node_id)) AS b
      FROM n GROUP BY ALL HAVING max(tick) > min(tick))
SELECT floor(a.x / 2000)::BIGINT AS from_square_x, floor(a.y / 2000)::BIGINT AS from_square_y,
       floor(b.x / 2000)::BIGINT AS to_square_x, floor(b.y / 2000)::BIGINT AS to_square_y,
       (((t0 % 86400 + 86400) % 86400) // 3600)::INT AS hour, count(*) AS trips, median(t1 - t0) AS median_seconds
FROM t JOIN road_nodes a ON a.node_id = t.a JOIN road_nodes b ON b.node_id = t.b GROUP BY ALL
"""

LINK_SPEED_DRIFT_SQL = f"""
WITH s AS (SELECT link_id, speed, 1 AS old FROM ({LINK_HOP_SPEEDS_SQL}) UNION ALL SELECT link_id, speed, 0 FROM ({BATCH_LINK_ANOMALIES_SQL})),
k AS (SELECT * FROM s WHERE speed IS NOT NULL AND NOT isnan(speed)),
c AS (SELECT link_id, sum(old)::BIGINT AS n, sum(1 - old)::BIGINT AS m, median(speed) FILTER (old = 1) AS history_median,
             median(speed) FILTER (old = 0) AS live_median FROM k GROUP BY ALL),
d AS (SELECT link_id, abs(sum(old) OVER w / n - sum(1 - old) OVER w / m) AS gap FROM k JOIN c USING (link_id)
      WHERE n > 0 AND m > 0 WINDOW w AS (PARTITION BY link_id ORDER BY speed)),
g AS (SELECT link_id, max(gap) AS distance FROM d GROUP BY link_id)
SELECT link_id, n AS history_hops, m AS live_hops, history_median, live_median, distance,
       distance > 1.36 * sqrt((n + m) / (n * m)) AS drifted
FROM c LEFT JOIN g USING (link_id)
"""

# All but the place, which may be that of any occurrence.
FOLDED_PINGS_SQL = f"""
SELECT uuid, tick, node_id, bool_or(NOT live) AS in_history, bool_or(live) AS in_live
FROM (SELECT uuid, tick, node_id, false AS live FROM ({HISTORY_PINGS_SQL}) UNION ALL SELECT uuid, tick, node_id, true FROM ({LIVE_PINGS_SQL}))
WHERE uuid IS NOT NULL AND tick IS NOT NULL AND node_id IS NOT NULL GROUP BY ALL
"""
