"""Reference SQL (DuckDB dialect) for the sensor collection jobs."""

DROP_NULLS_SQL = """
SELECT * FROM sensor_documents
WHERE _id IS NOT NULL AND uuid IS NOT NULL AND capability IS NOT NULL
  AND temperature IS NOT NULL AND NOT isnan(temperature)
  AND humidity IS NOT NULL AND NOT isnan(humidity)
  AND pressure IS NOT NULL AND NOT isnan(pressure)
  AND created_at IS NOT NULL AND date IS NOT NULL
"""

GET_ARRAY_ITEM_SQL = "SELECT snapshot_id, fetched_at, l[1] AS first_line FROM fleet_snapshots"

FILTERED_SENSOR_READINGS_SQL = """
SELECT uuid, created_at, temperature FROM sensor_documents
WHERE humidity >= 90 AND capability = 'environment_monitoring'
"""

SENSOR_CHANNEL_FEED_SQL = """
SELECT 'analytics' AS topic, 'update' AS event,
       CAST(timezone('UTC', created_at) AS DATE) AS day,
       list({'temperature': temperature, 'created_at': created_at, 'humidity': humidity}
            ORDER BY created_at, temperature, humidity) AS entries
FROM sensor_documents
WHERE temperature IS NOT NULL AND NOT isnan(temperature)
  AND humidity IS NOT NULL AND NOT isnan(humidity) AND created_at IS NOT NULL
GROUP BY ALL
"""

EXPORT_SENSOR_DOCUMENTS_SQL = "SELECT * FROM sensor_documents"

CURATED_SENSOR_DOCUMENTS_SQL = """
WITH clean AS (
  SELECT * REPLACE (
    CASE WHEN NOT isnan(temperature) AND temperature <> -999 THEN temperature END AS temperature,
    CASE WHEN NOT isnan(humidity) AND humidity <> -999 THEN humidity END AS humidity,
    CASE WHEN NOT isnan(pressure) AND pressure <> -999 THEN pressure END AS pressure)
  FROM sensor_documents)
SELECT * FROM clean WHERE coalesce(temperature, humidity, pressure) IS NOT NULL
QUALIFY uuid IS NULL OR date IS NULL
  OR row_number() OVER (PARTITION BY uuid, capability, date, temperature, humidity, pressure
                        ORDER BY created_at NULLS LAST, _id) = 1
"""
