"""Reference SQL (DuckDB dialect) for cleaning, telemetry and data-quality queries."""

from fleetspark.operators.detection_sql import DETECTION_CTES

REFERENCE_CLEAN_SQL = """
SELECT CAST(udi AS BIGINT) AS udi, product_id, type, CAST(air_temperature_k AS DOUBLE) AS air_temperature_k,
  CAST(process_temperature_k AS DOUBLE) AS process_temperature_k, CAST(rotational_speed_rpm AS DOUBLE) AS rotational_speed_rpm,
  CAST(torque_nm AS DOUBLE) AS torque_nm, CAST(tool_wear_min AS DOUBLE) AS tool_wear_min,
  CAST(machine_failure AS INTEGER) AS machine_failure, CAST(twf AS INTEGER) AS twf, CAST(hdf AS INTEGER) AS hdf,
  CAST(pwf AS INTEGER) AS pwf, CAST(osf AS INTEGER) AS osf, CAST(rnf AS INTEGER) AS rnf
FROM failure_reference"""

FAILURE_MODE_RATES_SQL = """
WITH t AS (SELECT count(*) AS total_real_rows, count(*) FILTER (WHERE machine_failure = 1) AS total_real_failures
           FROM failure_reference),
m AS (SELECT 'TWF' AS mode, count(*) FILTER (WHERE machine_failure = 1 AND twf = 1) AS failure_count FROM failure_reference
  UNION ALL SELECT 'HDF', count(*) FILTER (WHERE machine_failure = 1 AND hdf = 1) FROM failure_reference
  UNION ALL SELECT 'PWF', count(*) FILTER (WHERE machine_failure = 1 AND pwf = 1) FROM failure_reference
  UNION ALL SELECT 'OSF', count(*) FILTER (WHERE machine_failure = 1 AND osf = 1) FROM failure_reference
  UNION ALL SELECT 'RNF', count(*) FILTER (WHERE machine_failure = 1 AND rnf = 1) FROM failure_reference)
SELECT mode, failure_count,
  CASE WHEN total_real_failures = 0 THEN 0.0 ELSE failure_count / total_real_failures END AS share_of_real_failures,
  total_real_rows, total_real_failures
FROM m, t"""

RULE_LABEL_AGREEMENT_SQL = """
WITH p AS (
  SELECT coalesce(tool_wear_min BETWEEN 200 AND 240, false) AS p_twf, twf = 1 AS l_twf,
    coalesce((process_temperature_k - air_temperature_k) < 8.6 AND rotational_speed_rpm < 1380, false) AS p_hdf, hdf = 1 AS l_hdf,
    coalesce(torque_nm * rotational_speed_rpm * 2 * pi() / 60 < 3500 OR torque_nm * rotational_speed_rpm * 2 * pi() / 60 > 9000, false) AS p_pwf,
    pwf = 1 AS l_pwf,
    coalesce(tool_wear_min * torque_nm > CASE type WHEN 'L' THEN 11000 WHEN 'M' THEN 12000 ELSE 13000 END, false) AS p_osf,
    osf = 1 AS l_osf
  FROM failure_reference),
c AS (
  SELECT 'TWF' AS mode, p_twf AS pr, coalesce(l_twf, false) AS lb FROM p UNION ALL SELECT 'HDF', p_hdf, coalesce(l_hdf, false) FROM p
  UNION ALL SELECT 'PWF', p_pwf, coalesce(l_pwf, false) FROM p UNION ALL SELECT 'OSF', p_osf, coalesce(l_osf, false) FROM p)
SELECT mode, count(*) FILTER (WHERE pr AND lb) AS tp, count(*) FILTER (WHERE pr AND NOT lb) AS fp,
  count(*) FILTER (WHERE NOT pr AND lb) AS fn, count(*) FILTER (WHERE NOT pr AND NOT lb) AS tn,
  count(*) FILTER (WHERE pr) AS predicted, count(*) FILTER (WHERE lb) AS labelled
FROM c GROUP BY mode"""

MAINTENANCE_CLEAN_SQL = r"""
WITH typed AS (
  SELECT record_id, tenant_id, trim(machine_id) AS machine_id, lower(trim(event_type)) AS event_type, technician_notes,
    CASE WHEN regexp_full_match(trim(event_date), '\d{4}-\d{2}-\d{2}([T ].*)?')
           THEN TRY_CAST(substr(trim(event_date), 1, 10) AS DATE)
         WHEN regexp_full_match(trim(event_date), '\d{2}/\d{2}/\d{4}')
           THEN CAST(try_strptime(trim(event_date), '%d/%m/%Y') AS DATE) END AS event_date,
    CASE WHEN lower(trim(resolved)) IN ('true', '1', 'yes', 'y', 'resolved') THEN true
         WHEN lower(trim(resolved)) IN ('false', '0', 'no', 'n', 'open', 'unresolved') THEN false END AS resolved
  FROM maintenance_log)
SELECT record_id, tenant_id, machine_id, event_date, event_type, technician_notes, resolved FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, machine_id, event_date, event_type ORDER BY record_id) AS rn
  FROM typed WHERE machine_id IS NOT NULL AND machine_id <> '' AND event_date IS NOT NULL
    AND event_type IS NOT NULL AND resolved IS NOT NULL)
WHERE rn = 1"""

_TELEMETRY_CTES = DETECTION_CTES.rstrip() + """,
tele_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, machine_id, ts) AS rn FROM telemetry) WHERE rn = 1),
tele_clean AS (
  SELECT * FROM tele_dedup
  WHERE air_temperature_k BETWEEN 250 AND 350 AND process_temperature_k BETWEEN 250 AND 360
    AND rotational_speed_rpm BETWEEN 0 AND 5000 AND torque_nm BETWEEN 0 AND 200 AND tool_wear_min BETWEEN 0 AND 10000),
tele_flags AS (
  SELECT c.tenant_id, c.machine_id, c.ts,
    coalesce(p.pack_enabled AND c.tool_wear_min BETWEEN p.twf_lo AND p.twf_hi, false) AS flag_twf,
    coalesce(p.pack_enabled AND (c.process_temperature_k - c.air_temperature_k) < p.hdf_dt
             AND c.rotational_speed_rpm < p.hdf_rpm, false) AS flag_hdf,
    coalesce(p.pack_enabled AND (c.torque_nm * c.rotational_speed_rpm * 2 * pi() / 60 < p.pwf_lo
             OR c.torque_nm * c.rotational_speed_rpm * 2 * pi() / 60 > p.pwf_hi), false) AS flag_pwf,
    coalesce(p.pack_enabled AND c.tool_wear_min * c.torque_nm
             > CASE c.type WHEN 'L' THEN 11000 WHEN 'M' THEN 12000 ELSE 13000 END, false) AS flag_osf
  FROM tele_clean c LEFT JOIN pack p USING (tenant_id))
"""

TELEMETRY_CLEAN_SQL = _TELEMETRY_CTES + "SELECT * FROM tele_clean"

TELEMETRY_DROP_REPORT_SQL = _TELEMETRY_CTES + """
SELECT b.n AS rows_before, b.n - d.n AS duplicates_removed, d.n - c.n AS out_of_range_removed, c.n AS rows_after,
  100.0 * (b.n - c.n) / b.n AS dropped_pct
FROM (SELECT count(*) AS n FROM telemetry) b, (SELECT count(*) AS n FROM tele_dedup) d,
     (SELECT count(*) AS n FROM tele_clean) c"""

DERIVED_FEATURES_SQL = _TELEMETRY_CTES + """
SELECT tenant_id, machine_id, ts, torque_nm * rotational_speed_rpm * 2 * pi() / 60 AS power_w,
  process_temperature_k - air_temperature_k AS temp_diff_k, tool_wear_min * torque_nm AS wear_torque_product
FROM tele_clean"""

RULE_FLAGS_SQL = _TELEMETRY_CTES + "SELECT * FROM tele_flags"

FLAG_COUNTS_SQL = _TELEMETRY_CTES + """
SELECT tenant_id, machine_id, count(*) AS rows, count(*) FILTER (WHERE flag_twf) AS twf_count,
  count(*) FILTER (WHERE flag_hdf) AS hdf_count, count(*) FILTER (WHERE flag_pwf) AS pwf_count,
  count(*) FILTER (WHERE flag_osf) AS osf_count
FROM tele_flags GROUP BY ALL"""

TELEMETRY_UNPIVOT_SQL = """
SELECT tenant_id, machine_id, sensor_name, ts, value FROM (
  UNPIVOT (SELECT tenant_id, machine_id, ts, air_temperature_k, process_temperature_k, rotational_speed_rpm, torque_nm,
                  tool_wear_min, production_rate, energy_consumption_kwh, defect_rate FROM telemetry)
  ON air_temperature_k, process_temperature_k, rotational_speed_rpm, torque_nm, tool_wear_min, production_rate,
     energy_consumption_kwh, defect_rate INTO NAME sensor_name VALUE value)
WHERE value IS NOT NULL"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'sensor_readings' AS table_name, count(*) AS row_count FROM sensor_readings
UNION ALL SELECT 'export_rows', count(*) FROM export_rows UNION ALL SELECT 'uploads', count(*) FROM uploads
UNION ALL SELECT 'machines', count(*) FROM machines UNION ALL SELECT 'sensor_registry', count(*) FROM sensor_registry
UNION ALL SELECT 'tenant_settings', count(*) FROM tenant_settings
UNION ALL SELECT 'failure_reference', count(*) FROM failure_reference
UNION ALL SELECT 'telemetry', count(*) FROM telemetry UNION ALL SELECT 'maintenance_log', count(*) FROM maintenance_log
UNION ALL SELECT 'maint_docs', count(*) FROM maint_docs UNION ALL SELECT 'doc_manifest', count(*) FROM doc_manifest
UNION ALL SELECT 'questions', count(*) FROM questions"""

ORPHAN_CHECK_SQL = DETECTION_CTES + """
SELECT child_table, tenant_id, machine_id, count(*) AS child_rows FROM (
  SELECT 'readings' AS child_table, tenant_id, machine_id FROM accepted
  UNION ALL SELECT 'telemetry', tenant_id, machine_id FROM telemetry
  UNION ALL SELECT 'maintenance', tenant_id, trim(machine_id) FROM maintenance_log) c
WHERE NOT EXISTS (SELECT 1 FROM machines m WHERE m.tenant_id = c.tenant_id AND m.machine_id = c.machine_id)
GROUP BY ALL"""

_TS_TEXT = ("strftime({c}, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us({c}) % 1000000 <> 0 "
            "THEN '.' || lpad(CAST(epoch_us({c}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END")

DUPLICATE_KEY_GROUPS_SQL = (
    "WITH full_rows AS (\n"
    "  SELECT 'sensor_readings' AS table_name, [tenant_id, machine_id, sensor_name, " + _TS_TEXT.format(c="ts")
    + "] AS key_values, n FROM (SELECT *, count(*) AS n FROM sensor_readings GROUP BY ALL)\n"
    "  UNION ALL SELECT 'telemetry', [tenant_id, machine_id, " + _TS_TEXT.format(c="ts") + "], n\n"
    "    FROM (SELECT *, count(*) AS n FROM telemetry GROUP BY ALL)\n"
    "  UNION ALL SELECT 'maintenance_log', [tenant_id, machine_id, event_date, event_type], n\n"
    "    FROM (SELECT *, count(*) AS n FROM maintenance_log GROUP BY ALL)\n"
    "  UNION ALL SELECT 'machines', [tenant_id, machine_id], n FROM (SELECT *, count(*) AS n FROM machines GROUP BY ALL))\n"
    "SELECT table_name, key_values, sum(n)::BIGINT AS rows, count(*) AS distinct_rows FROM full_rows\n"
    "GROUP BY table_name, key_values HAVING sum(n) > 1")

DOMAIN_VIOLATIONS_SQL = r"""
WITH reg AS (SELECT DISTINCT ON (tenant_id, sensor_name) * FROM sensor_registry)
SELECT 'sensor_registry' AS table_name, 'name_pattern' AS rule, tenant_id, sensor_name AS ref, sensor_name AS value
FROM reg WHERE NOT regexp_full_match(sensor_name, '[a-z][a-z0-9_]{0,63}')
UNION ALL SELECT 'sensor_registry', 'min_le_max', tenant_id, sensor_name,
  CAST(normal_min AS VARCHAR) || ' > ' || CAST(normal_max AS VARCHAR)
FROM reg WHERE normal_min IS NOT NULL AND normal_max IS NOT NULL AND normal_min > normal_max
UNION ALL SELECT 'sensor_registry', 'z_positive', tenant_id, sensor_name, CAST(z_score_threshold AS VARCHAR)
FROM reg WHERE z_score_threshold IS NOT NULL AND z_score_threshold <= 0
UNION ALL SELECT 'machines', 'type_domain', tenant_id, machine_id, type
FROM machines WHERE type IS NOT NULL AND type NOT IN ('L', 'M', 'H')
UNION ALL SELECT DISTINCT 'tenant_settings', 'json_object', tenant_id, strftime(updated_at, '%Y-%m-%d %H:%M:%S'), config
FROM tenant_settings WHERE NOT CASE WHEN json_valid(config) THEN json_type(CAST(config AS JSON)) = 'OBJECT' ELSE false END
UNION ALL SELECT t, 'tenant_pattern', tenant_id, NULL, tenant_id FROM (
  SELECT DISTINCT 'sensor_registry' AS t, tenant_id FROM sensor_registry
  UNION SELECT DISTINCT 'machines', tenant_id FROM machines
  UNION SELECT DISTINCT 'tenant_settings', tenant_id FROM tenant_settings)
WHERE NOT regexp_full_match(tenant_id, '[a-z0-9][a-z0-9_-]{0,47}')"""
