"""Reference SQL (DuckDB dialect) for the fleet and history queries, over the detection CTEs."""

from fleetspark.operators.detection_sql import DETECTION_CTES

_CTES = DETECTION_CTES.rstrip() + """,
ranked_summary AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, machine_id ORDER BY window_start DESC) AS rank FROM summary
),
latest AS (SELECT * FROM ranked_summary WHERE rank = 1),
trend AS (SELECT * FROM ranked_summary WHERE rank <= 24),
floors AS (SELECT tenant_id, machine_id, min(window_start) AS trend_floor FROM trend GROUP BY ALL)
"""

SUMMARY_HISTORY_SQL = _CTES + """
SELECT tenant_id, machine_id, window_start, window_end, reading_count, anomalous_reading_count,
  max_anomaly_score, health_status, CAST(rank AS INTEGER) AS rank FROM ranked_summary WHERE rank <= 168"""

MACHINE_HEALTH_SQL = _CTES + """
SELECT tenant_id, machine_id, window_start, health_status, max_anomaly_score, anomalous_reading_count,
  reading_count FROM latest"""

ANOMALY_HISTORY_SQL = _CTES + """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY tenant_id, machine_id ORDER BY detected_at DESC) AS INTEGER) AS rank
  FROM anomalies) WHERE rank <= 100"""

FLEET_STATUS_SQL = _CTES + """
SELECT d.tenant_id, d.machine_id, d.production_line, d.type, l.window_start, l.health_status,
  l.max_anomaly_score, l.anomalous_reading_count, l.reading_count
FROM machine_dim d JOIN latest l USING (tenant_id, machine_id)"""

FLEET_TREND_SQL = _CTES + """
SELECT tenant_id, machine_id, window_start, window_end, health_status, max_anomaly_score,
  anomalous_reading_count, reading_count, CAST(rank AS INTEGER) AS rank FROM trend"""

FLEET_RECENT_HIGH_SQL = _CTES + """
SELECT a.tenant_id, a.machine_id, f.trend_floor, count(*) AS high_count, max(a.detected_at) AS latest_high_at
FROM anomalies a JOIN floors f USING (tenant_id, machine_id)
WHERE a.severity = 'HIGH' AND a.detected_at >= f.trend_floor GROUP BY ALL"""

INSPECTION_RANKING_SQL = _CTES + """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY tenant_id
      ORDER BY high_count DESC, anomaly_count DESC, machine_id) AS INTEGER) AS rank
  FROM (SELECT tenant_id, machine_id, count(*) AS anomaly_count,
          count(*) FILTER (WHERE severity = 'HIGH') AS high_count, max(detected_at) AS latest_detected_at
        FROM anomalies WHERE detected_at >= TIMESTAMPTZ '2026-02-23 00:00:00+00' GROUP BY ALL))
WHERE rank <= 5"""

READINGS_HISTORY_SQL = _CTES + """
SELECT * FROM (
  SELECT tenant_id, machine_id, sensor_name, ts, value,
    CAST(row_number() OVER (PARTITION BY tenant_id, machine_id ORDER BY ts DESC, sensor_name) AS INTEGER) AS rank
  FROM accepted) WHERE rank <= 1000"""

MACHINE_TOTALS_SQL = _CTES + """
SELECT tenant_id, machine_id, max(anomaly_score) AS peak_score, count(*) AS anomalous_readings,
  count(*) FILTER (WHERE severity = 'HIGH') AS high_events, min(detected_at) AS first_detected_at,
  max(detected_at) AS last_detected_at
FROM anomalies GROUP BY ALL"""

MACHINE_LIST_SQL = _CTES + """
SELECT d.tenant_id, d.machine_id, d.production_line, d.type, d.name, d.location,
  r.last_ts IS NOT NULL AS has_readings, r.last_ts AS last_reading_ts
FROM machine_dim d LEFT JOIN (SELECT tenant_id, machine_id, max(ts) AS last_ts FROM accepted GROUP BY ALL) r
  USING (tenant_id, machine_id)"""

ENRICH_MACHINES_SQL = _CTES + """
SELECT a.tenant_id, a.machine_id, a.sensor_name, a.ts, a.value,
  coalesce(d.production_line, 'UNASSIGNED') AS production_line, d.type
FROM accepted a LEFT JOIN machine_dim d USING (tenant_id, machine_id)"""

READINGS_PIVOT_WIDE_SQL = _CTES + """
SELECT tenant_id, machine_id, ts,
  max(value) FILTER (WHERE sensor_name = 'air_temperature_k') AS air_temperature_k,
  max(value) FILTER (WHERE sensor_name = 'process_temperature_k') AS process_temperature_k,
  max(value) FILTER (WHERE sensor_name = 'rotational_speed_rpm') AS rotational_speed_rpm,
  max(value) FILTER (WHERE sensor_name = 'torque_nm') AS torque_nm,
  max(value) FILTER (WHERE sensor_name = 'tool_wear_min') AS tool_wear_min,
  max(value) FILTER (WHERE sensor_name = 'production_rate') AS production_rate,
  max(value) FILTER (WHERE sensor_name = 'energy_consumption_kwh') AS energy_consumption_kwh,
  max(value) FILTER (WHERE sensor_name = 'defect_rate') AS defect_rate
FROM accepted WHERE sensor_name IN ('air_temperature_k', 'process_temperature_k', 'rotational_speed_rpm',
  'torque_nm', 'tool_wear_min', 'production_rate', 'energy_consumption_kwh', 'defect_rate')
GROUP BY tenant_id, machine_id, ts"""

RUN_METRICS_SQL = _CTES + """,
rejected AS (
  SELECT upload_id, count(*) FILTER (WHERE code <> 'machine_id_too_long') AS n FROM classified
  WHERE code IS NOT NULL GROUP BY upload_id
  UNION ALL SELECT upload_id, count(*) FROM classified WHERE code = 'machine_id_too_long' GROUP BY upload_id
  UNION ALL SELECT upload_id, count(*) FROM candidates WHERE pos > 1 GROUP BY upload_id
)
SELECT r.upload_id, u.tenant_id, count(*) AS rows_in,
  coalesce((SELECT count(*) FROM accepted a WHERE a.upload_id = r.upload_id), 0) AS rows_loaded,
  coalesce((SELECT sum(n) FROM rejected j WHERE j.upload_id = r.upload_id), 0) AS rows_rejected,
  count(*) FILTER (WHERE r.value IS NULL) AS rows_empty
FROM sensor_readings r LEFT JOIN uploads u USING (upload_id) GROUP BY r.upload_id, u.tenant_id"""

