"""Reference SQL (DuckDB dialect) for bus snapping: the same projection
written out in SQL, and the nearest node by brute force over all nodes."""

from ..functions.geo import _A, _ALPHA, _C, UTM_K0, utm_zone_meridian


def _utm_sql(lat: str, lon: str, zone: int = 23) -> tuple[str, str]:
    lam = f"(radians({lon}) - radians({utm_zone_meridian(zone)}))"
    t = f"sinh(atanh(sin(radians({lat}))) - {_C!r} * atanh({_C!r} * sin(radians({lat}))))"
    xi = f"atan2({t}, cos({lam}))"
    eta = f"atanh(sin({lam}) / sqrt(1 + ({t}) * ({t})))"
    east = " + ".join([eta] + [f"{a!r} * cos({2 * j}.0 * {xi}) * sinh({2 * j}.0 * {eta})"
                               for j, a in enumerate(_ALPHA, 1)])
    north = " + ".join([xi] + [f"{a!r} * sin({2 * j}.0 * {xi}) * cosh({2 * j}.0 * {eta})"
                               for j, a in enumerate(_ALPHA, 1)])
    k = UTM_K0 * _A
    return f"(500000.0 + {k!r} * ({east}))", f"(10000000.0 + {k!r} * ({north}))"


_X, _Y = _utm_sql("lat", "lon")

SIGHTINGS_SQL = """
SELECT s.snapshot_id, v.p AS prefix, v.py AS lat, v.px AS lon, v.ta AS timestamp,
       ln.c AS display, ln.cl AS line_identifier, ln.sl AS direction,
       ln.lt0 AS display_origin, ln.lt1 AS display_destination, ln.qv AS vehicles_count
FROM fleet_snapshots s, unnest(s.l) AS t(ln), unnest(ln.vs) AS u(v)
"""

SNAP_FLEET_SQL = f"""
WITH p AS (
  SELECT row_number() OVER () AS rid, *, {_X} AS x, {_Y} AS y FROM ({SIGHTINGS_SQL})
),
best AS (
  SELECT p.rid, min({{'d2': (n.x - p.x) * (n.x - p.x) + (n.y - p.y) * (n.y - p.y),
                     'node_id': n.node_id, 'x': n.x, 'y': n.y}}) AS b
  FROM p, road_nodes n WHERE p.x IS NOT NULL AND p.y IS NOT NULL GROUP BY p.rid
)
SELECT snapshot_id, prefix, lat, lon, timestamp, display, line_identifier, direction,
       display_origin, display_destination, vehicles_count, x, y,
       b.node_id AS node_id, b.x AS rounded_x, b.y AS rounded_y
FROM p LEFT JOIN best USING (rid)
"""

EXPORT_VEHICLE_DOCUMENTS_SQL = f"""
SELECT snapshot_id, prefix, lat, lon, timestamp, display, line_identifier, direction,
       display_origin, display_destination, vehicles_count, rounded_x, rounded_y
FROM ({SNAP_FLEET_SQL})
WHERE prefix = (SELECT min(v.p) FROM fleet_snapshots s, unnest(s.l) AS t(ln), unnest(ln.vs) AS u(v))
ORDER BY timestamp, snapshot_id
LIMIT 100000
"""

# Consecutive snapped sightings of each bus (by position time, then node)
# along a directed road link (the greatest link id among parallel ones).
FLEET_LINK_SPEEDS_SQL = f"""
WITH s AS (
  SELECT prefix, CAST(epoch(CAST(timestamp AS TIMESTAMP)) AS BIGINT) AS t, node_id
  FROM ({SNAP_FLEET_SQL})
  WHERE prefix IS NOT NULL AND node_id IS NOT NULL AND try_cast(timestamp AS TIMESTAMP) IS NOT NULL
),
h AS (
  SELECT * FROM (
    SELECT prefix, lag(t) OVER w AS from_time, lag(node_id) OVER w AS from_node,
           t AS to_time, node_id AS to_node
    FROM s WINDOW w AS (PARTITION BY prefix ORDER BY t, node_id)
  ) WHERE from_time IS NOT NULL
),
l AS (
  SELECT * FROM road_links
  QUALIFY row_number() OVER (PARTITION BY from_node, to_node ORDER BY link_id DESC) = 1
)
SELECT h.prefix, h.from_time, h.from_node, h.to_time, h.to_node, l.link_id, l.length,
       h.to_time - h.from_time AS seconds, l.length / (h.to_time - h.from_time) AS speed
FROM h JOIN l ON h.from_node = l.from_node AND h.to_node = l.to_node
WHERE h.to_time - h.from_time > 0
"""
