"""Reference SQL (DuckDB dialect) for the comparison of both speed feeds."""

from .fleet_sql import _utm_sql
from .links_sql import LINK_HOP_SPEEDS_SQL, TRAIN_LINK_THRESHOLDS_SQL
from .segments_sql import MAD_SEGMENT_ANOMALIES_SQL


def _ends_sql(name: str) -> str:
    x, y = _utm_sql("lat", "lon")
    return f"""(
  SELECT lat, lon, arg_min(node_id, (d2, node_id)) AS node_id
  FROM (SELECT lat, lon, node_id, (n.x - p.x) * (n.x - p.x) + (n.y - p.y) * (n.y - p.y) AS d2
        FROM (SELECT *, {x} AS x, {y} AS y FROM (SELECT DISTINCT {name}_lat AS lat, {name}_lon AS lon FROM m)) p, road_nodes n)
  GROUP BY ALL)"""


COMPARE_SPEED_FEEDS_SQL = f"""
WITH m AS (
  SELECT origin_lat, origin_lon, dest_lat, dest_lon, count(avg_speed) AS readings, median(avg_speed) AS monitor_median,
         count(*) FILTER (is_anomaly) AS monitor_anomalies
  FROM ({MAD_SEGMENT_ANOMALIES_SQL})
  WHERE origin_lat IS NOT NULL AND origin_lon IS NOT NULL AND dest_lat IS NOT NULL AND dest_lon IS NOT NULL GROUP BY ALL),
v AS (
  SELECT h.link_id, count(*) AS hops, median(3.6 * speed) AS vehicle_median,
         count(*) FILTER (speed > upper_threshold OR speed < lower_threshold) AS vehicle_anomalies
  FROM ({LINK_HOP_SPEEDS_SQL}) h JOIN ({TRAIN_LINK_THRESHOLDS_SQL}) USING (link_id) GROUP BY ALL)
SELECT origin_lat, origin_lon, dest_lat, dest_lon, a.node_id AS from_node, b.node_id AS to_node, l.link_id, readings, monitor_median,
       monitor_anomalies, coalesce(hops, 0) AS hops, vehicle_median, coalesce(vehicle_anomalies, 0) AS vehicle_anomalies
FROM m JOIN {_ends_sql("origin")} a ON a.lat = origin_lat AND a.lon = origin_lon
JOIN {_ends_sql("dest")} b ON b.lat = dest_lat AND b.lon = dest_lon
LEFT JOIN (SELECT from_node, to_node, max(link_id) AS link_id FROM road_links GROUP BY ALL) l ON l.from_node = a.node_id AND l.to_node = b.node_id
LEFT JOIN v USING (link_id)
"""
