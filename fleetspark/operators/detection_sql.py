"""Reference SQL (DuckDB dialect) stating what the detection queries return.

Written independently of the Spark plans, brute force where that is clearest
(the baseline is a self-join over rank ranges), over views named like the input
tables.  Tests run both and compare.
"""

# Common table expressions: merged settings, calibration, rules, accepted readings,
# machine dimension, ranks, baselines, flags, per-timestamp scores.
DETECTION_CTES = r"""
WITH
settings_valid AS (
  SELECT tenant_id, updated_at, CAST(config AS JSON) AS cfg FROM tenant_settings
  WHERE CASE WHEN json_valid(config) THEN json_type(CAST(config AS JSON)) = 'OBJECT' ELSE false END
),
settings_kv AS (
  SELECT tenant_id, updated_at, k AS key, json_extract(cfg, '$."' || k || '"') AS val
  FROM settings_valid, unnest(json_keys(cfg)) AS t(k)
),
settings_latest AS (
  SELECT tenant_id, key, arg_max(val, updated_at) AS val FROM settings_kv GROUP BY tenant_id, key
),
settings_tenants AS (SELECT DISTINCT tenant_id FROM settings_valid),
settings_doc AS (
  SELECT t.tenant_id,
    max(CASE WHEN key = 'anomaly' THEN val END) AS anomaly,
    max(CASE WHEN key = 'risk' THEN val END) AS risk,
    max(CASE WHEN key = 'rag_min_term_coverage_lexical' THEN val END) AS coverage,
    max(CASE WHEN key = 'machine_id' THEN val END) AS machine_id
  FROM settings_tenants t LEFT JOIN settings_latest l USING (tenant_id) GROUP BY t.tenant_id
),
settings_merged AS (
  SELECT tenant_id,
    CASE WHEN json_type(anomaly, '$.z_score_threshold') IN ('DOUBLE','BIGINT','UBIGINT')
         THEN CAST(json_extract_string(anomaly, '$.z_score_threshold') AS DOUBLE) END AS z_score_threshold,
    CASE WHEN json_type(anomaly, '$.rolling_window_readings') IN ('BIGINT','UBIGINT')
         THEN CAST(json_extract_string(anomaly, '$.rolling_window_readings') AS INTEGER) END AS rolling_window_readings,
    coalesce(json_type(anomaly, '$.rule_packs.ai4i') = 'OBJECT', false) AS pack_enabled,
    CASE WHEN json_type(risk, '$.sustained_medium_rate') IN ('DOUBLE','BIGINT','UBIGINT')
         THEN CAST(json_extract_string(risk, '$.sustained_medium_rate') AS DOUBLE) END AS sustained_medium_rate,
    CASE WHEN json_type(risk, '$.sustained_high_rate') IN ('DOUBLE','BIGINT','UBIGINT')
         THEN CAST(json_extract_string(risk, '$.sustained_high_rate') AS DOUBLE) END AS sustained_high_rate,
    CASE WHEN json_type(risk, '$.min_trend_windows') IN ('BIGINT','UBIGINT')
         THEN CAST(json_extract_string(risk, '$.min_trend_windows') AS INTEGER) END AS min_trend_windows,
    CASE WHEN json_type(coverage) IN ('DOUBLE','BIGINT','UBIGINT')
         THEN CAST(CAST(coverage AS VARCHAR) AS DOUBLE) END AS coverage_floor,
    json_extract_string(machine_id, '$.id_prefix') AS id_prefix,
    json_extract(anomaly, '$.rule_packs.ai4i') AS pack_doc
  FROM settings_doc
),
calibration AS (
  SELECT t.tenant_id,
    coalesce(m.z_score_threshold, 3.0) AS z_score_threshold,
    coalesce(m.rolling_window_readings, 288) AS rolling_window_readings,
    coalesce(m.pack_enabled, false) AS pack_enabled,
    coalesce(m.sustained_medium_rate, 0.05) AS sustained_medium_rate,
    coalesce(m.sustained_high_rate, 0.25) AS sustained_high_rate,
    coalesce(m.min_trend_windows, 6) AS min_trend_windows,
    coalesce(m.coverage_floor, 0.3) AS coverage_floor,
    m.pack_doc
  FROM (SELECT tenant_id FROM sensor_registry UNION SELECT tenant_id FROM tenant_settings) t
  LEFT JOIN settings_merged m USING (tenant_id)
),
pack AS (
  SELECT tenant_id, pack_enabled,
    coalesce(TRY_CAST(json_extract_string(pack_doc, '$.twf_wear_min_minutes') AS DOUBLE), 200.0) AS twf_lo,
    coalesce(TRY_CAST(json_extract_string(pack_doc, '$.twf_wear_max_minutes') AS DOUBLE), 240.0) AS twf_hi,
    coalesce(TRY_CAST(json_extract_string(pack_doc, '$.hdf_temp_diff_k') AS DOUBLE), 8.6) AS hdf_dt,
    coalesce(TRY_CAST(json_extract_string(pack_doc, '$.hdf_rotational_speed_rpm') AS DOUBLE), 1380.0) AS hdf_rpm,
    coalesce(TRY_CAST(json_extract_string(pack_doc, '$.pwf_min_power_w') AS DOUBLE), 3500.0) AS pwf_lo,
    coalesce(TRY_CAST(json_extract_string(pack_doc, '$.pwf_max_power_w') AS DOUBLE), 9000.0) AS pwf_hi
  FROM calibration
),
rules AS (
  SELECT DISTINCT r.tenant_id, r.sensor_name, r.unit, r.normal_min, r.normal_max,
    coalesce(r.z_score_threshold, c.z_score_threshold) AS z_threshold,
    CAST(c.rolling_window_readings AS INTEGER) AS window_n, r.enabled, c.pack_enabled,
    CASE r.sensor_name WHEN 'torque_nm' THEN 'Torque' WHEN 'tool_wear_min' THEN 'Tool wear'
      WHEN 'production_rate' THEN 'Production rate' WHEN 'defect_rate' THEN 'Defect rate'
      WHEN 'energy_consumption_kwh' THEN 'Energy consumption'
      ELSE upper(substr(replace(r.sensor_name, '_', ' '), 1, 1)) || lower(substr(replace(r.sensor_name, '_', ' '), 2)) END AS label
  FROM sensor_registry r JOIN calibration c USING (tenant_id)
  WHERE regexp_full_match(r.sensor_name, '[a-z][a-z0-9_]{0,63}')
    AND (r.normal_min IS NULL OR r.normal_max IS NULL OR r.normal_min <= r.normal_max)
    AND (r.z_score_threshold IS NULL OR r.z_score_threshold > 0)
),
unit_alias(alias, canon) AS (VALUES ('degC','C'),('degF','F'),('kelvin','K'),('amps','A'),('%','percent'),
  ('KPa','kPa'),('Bar','bar'),('PSI','psi')),
unit_def(unit, dim, s, o) AS (VALUES ('K','temperature',1.0,0.0),('C','temperature',1.0,273.15),
  ('F','temperature',5.0/9.0,273.15-32.0*5.0/9.0),('Pa','pressure',1.0,0.0),('kPa','pressure',1e3,0.0),
  ('MPa','pressure',1e6,0.0),('bar','pressure',1e5,0.0),('psi','pressure',6894.757293168,0.0),
  ('A','current',1.0,0.0),('mA','current',1e-3,0.0),('W','power',1.0,0.0),('kW','power',1e3,0.0),
  ('hp','power',745.699872,0.0),('Nm','torque',1.0,0.0),('lbf_ft','torque',1.355818,0.0),
  ('mm_s','velocity',1.0,0.0),('in_s','velocity',25.4,0.0),('m3_h','flow',1.0,0.0),
  ('L_min','flow',0.06,0.0),('gpm','flow',0.2271247,0.0),('mm','length',1.0,0.0),('in','length',25.4,0.0),
  ('fraction','ratio',1.0,0.0),('percent','ratio',0.01,0.0)),
reg AS (SELECT DISTINCT tenant_id, sensor_name, unit AS unit_to FROM sensor_registry),
arrivals AS (
  SELECT a.upload_id, a.line, a.tenant_id, trim(a.machine_id) AS machine_id, trim(a.sensor_name) AS sensor_name,
    a.ts, a.value, a.received_at, reg.unit_to,
    CASE WHEN a.unit IS NULL OR trim(a.unit) = '' THEN reg.unit_to ELSE trim(a.unit) END AS unit_from
  FROM sensor_readings a LEFT JOIN reg ON reg.tenant_id = a.tenant_id AND reg.sensor_name = trim(a.sensor_name)
  WHERE a.value IS NOT NULL
),
converted AS (
  SELECT a.*,
    CASE WHEN isnan(a.value) OR isinf(a.value) THEN NULL
         WHEN coalesce(fa.canon, a.unit_from) = coalesce(ta.canon, a.unit_to) THEN a.value
         WHEN uf.dim IS NOT NULL AND uf.dim = ut.dim THEN ((a.value * uf.s + uf.o) - ut.o) / ut.s
    END AS conv
  FROM arrivals a
  LEFT JOIN unit_alias fa ON fa.alias = a.unit_from
  LEFT JOIN unit_alias ta ON ta.alias = a.unit_to
  LEFT JOIN unit_def uf ON uf.unit = coalesce(fa.canon, a.unit_from)
  LEFT JOIN unit_def ut ON ut.unit = coalesce(ta.canon, a.unit_to)
),
classified AS (
  SELECT *, CASE WHEN machine_id = '' THEN 'missing_machine_id'
    WHEN length(machine_id) > 64 THEN 'machine_id_too_long'
    WHEN unit_to IS NULL THEN 'unknown_sensor'
    WHEN isnan(value) THEN 'non_numeric'
    WHEN isinf(value) THEN 'non_finite'
    WHEN conv IS NULL THEN 'bad_unit' END AS code
  FROM converted
),
candidates AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, machine_id, sensor_name, ts
                               ORDER BY received_at, upload_id, line) AS pos,
         first_value(conv) OVER (PARTITION BY tenant_id, machine_id, sensor_name, ts
                                 ORDER BY received_at, upload_id, line) AS winner_value
  FROM classified WHERE code IS NULL
),
accepted AS (
  SELECT tenant_id, machine_id, sensor_name, ts, conv AS value, upload_id, line, received_at
  FROM candidates WHERE pos = 1
),
machine_records AS (
  SELECT tenant_id, machine_id, updated_at, name, install_date, location,
    CASE WHEN production_line IS NULL OR trim(production_line) = '' THEN 'UNASSIGNED' ELSE production_line END AS line,
    CASE WHEN upper(trim(type)) IN ('L','M','H') THEN upper(trim(type)) END AS kind
  FROM machines
),
machine_dim AS (
  SELECT tenant_id, machine_id,
    coalesce(arg_max(line, updated_at) FILTER (WHERE line <> 'UNASSIGNED'), 'UNASSIGNED') AS production_line,
    arg_max(kind, updated_at) FILTER (WHERE kind IS NOT NULL) AS type,
    arg_max(name, updated_at) FILTER (WHERE name IS NOT NULL) AS name,
    arg_max(install_date, updated_at) FILTER (WHERE install_date IS NOT NULL) AS install_date,
    arg_max(location, updated_at) FILTER (WHERE location IS NOT NULL) AS location,
    max(updated_at) AS updated_at
  FROM machine_records GROUP BY tenant_id, machine_id
),
rule_rows AS (
  SELECT a.tenant_id, a.machine_id, a.sensor_name, a.ts, a.value, r.unit, r.normal_min, r.normal_max,
    r.z_threshold, r.window_n, r.enabled, r.label,
    dense_rank() OVER (PARTITION BY a.tenant_id, a.machine_id ORDER BY a.ts) AS rnk
  FROM accepted a JOIN rules r USING (tenant_id, sensor_name)
),
baseline AS (
  SELECT x.tenant_id, x.machine_id, x.sensor_name, x.ts, x.value,
    avg(y.value) AS baseline_mean, stddev_samp(y.value) AS baseline_std, count(y.value) AS baseline_count
  FROM rule_rows x LEFT JOIN rule_rows y
    ON y.tenant_id = x.tenant_id AND y.machine_id = x.machine_id AND y.sensor_name = x.sensor_name
   AND y.rnk BETWEEN x.rnk - x.window_n AND x.rnk - 1
  WHERE x.enabled
  GROUP BY x.tenant_id, x.machine_id, x.sensor_name, x.ts, x.value
),
flags AS (
  SELECT b.*, r.z_threshold, r.normal_min, r.normal_max, r.label, r.unit,
    CASE WHEN baseline_std IS NOT NULL AND baseline_std > 0.01 THEN (b.value - baseline_mean) / baseline_std ELSE 0.0 END AS z
  FROM baseline b JOIN rules r USING (tenant_id, sensor_name)
),
flags2 AS (
  SELECT *, abs(z) > z_threshold AS z_flag,
    coalesce((normal_min IS NOT NULL AND value < normal_min) OR (normal_max IS NOT NULL AND value > normal_max), false) AS range_flag,
    CASE sensor_name WHEN 'torque_nm' THEN 0 WHEN 'tool_wear_min' THEN 1 WHEN 'production_rate' THEN 2
      WHEN 'defect_rate' THEN 3 WHEN 'energy_consumption_kwh' THEN 4 ELSE 5 END AS sorder
  FROM flags
),
reasons AS (
  SELECT tenant_id, machine_id, ts, grp, sorder, sensor_name, txt FROM (
    SELECT tenant_id, machine_id, ts, 1 AS grp, sorder, sensor_name,
           label || ' statistically unlike this machine''s recent history' AS txt FROM flags2 WHERE z_flag
    UNION ALL
    SELECT tenant_id, machine_id, ts, 2, sorder, sensor_name,
           label || ' outside its normal range [' || coalesce(CAST(normal_min AS VARCHAR), 'None') || ', '
           || coalesce(CAST(normal_max AS VARCHAR), 'None') || '] ' || unit FROM flags2 WHERE range_flag)
),
ts_stats AS (
  SELECT tenant_id, machine_id, ts,
    max(CASE WHEN sensor_name = 'air_temperature_k' THEN value END) AS air,
    max(CASE WHEN sensor_name = 'process_temperature_k' THEN value END) AS proc,
    max(CASE WHEN sensor_name = 'rotational_speed_rpm' THEN value END) AS rpm,
    max(CASE WHEN sensor_name = 'torque_nm' THEN value END) AS torque,
    max(CASE WHEN sensor_name = 'tool_wear_min' THEN value END) AS wear
  FROM rule_rows GROUP BY tenant_id, machine_id, ts
),
flag_counts AS (
  SELECT tenant_id, machine_id, ts, count(*) FILTER (WHERE z_flag) AS nz, count(*) FILTER (WHERE range_flag) AS nr
  FROM flags2 GROUP BY tenant_id, machine_id, ts
),
pack_flags AS (
  SELECT s.tenant_id, s.machine_id, s.ts,
    coalesce(p.pack_enabled AND s.wear BETWEEN p.twf_lo AND p.twf_hi, false) AS flag_twf,
    coalesce(p.pack_enabled AND (s.proc - s.air) < p.hdf_dt AND s.rpm < p.hdf_rpm, false) AS flag_hdf,
    coalesce(p.pack_enabled AND (s.torque * s.rpm * 2 * pi() / 60 < p.pwf_lo OR s.torque * s.rpm * 2 * pi() / 60 > p.pwf_hi), false) AS flag_pwf,
    coalesce(p.pack_enabled AND s.wear * s.torque > CASE m.type WHEN 'L' THEN 11000 WHEN 'M' THEN 12000 ELSE 13000 END, false) AS flag_osf
  FROM ts_stats s LEFT JOIN pack p USING (tenant_id) LEFT JOIN machine_dim m USING (tenant_id, machine_id)
),
scores AS (
  SELECT p.*, CAST(CAST(flag_twf AS INT) + CAST(flag_hdf AS INT) + CAST(flag_pwf AS INT) + CAST(flag_osf AS INT)
         + coalesce(c.nz, 0) + coalesce(c.nr, 0) AS INTEGER) AS anomaly_score
  FROM pack_flags p LEFT JOIN flag_counts c USING (tenant_id, machine_id, ts)
),
anomalies AS (
  SELECT s.tenant_id, s.machine_id, s.ts AS detected_at, s.anomaly_score,
    CASE WHEN s.anomaly_score >= 3 THEN 'HIGH' ELSE 'MEDIUM' END AS severity,
    (SELECT string_agg(txt, '; ' ORDER BY o1, o2, o3) FROM (
        SELECT 0 AS o1, 0 AS o2, 'Tool wear in AI4I TWF failure window (200-240 min)' AS o3, 'Tool wear in AI4I TWF failure window (200-240 min)' AS txt WHERE s.flag_twf
        UNION ALL SELECT 0, 1, '', 'Heat dissipation failure pattern: low temp differential + low rotational speed' WHERE s.flag_hdf
        UNION ALL SELECT 0, 2, '', 'Power outside safe operating band (torque x rotational speed)' WHERE s.flag_pwf
        UNION ALL SELECT 0, 3, '', 'Overstrain: tool_wear x torque exceeds type-specific threshold' WHERE s.flag_osf
        UNION ALL SELECT grp, sorder, sensor_name, txt FROM reasons r
          WHERE r.tenant_id = s.tenant_id AND r.machine_id = s.machine_id AND r.ts = s.ts)) AS triggered_reasons
  FROM scores s WHERE s.anomaly_score > 0
),
summary AS (
  SELECT tenant_id, machine_id, date_trunc('hour', ts) AS window_start,
    date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
    count(*) AS reading_count, count(*) FILTER (WHERE anomaly_score > 0) AS anomalous_reading_count,
    max(anomaly_score) AS max_anomaly_score,
    CASE WHEN max(anomaly_score) >= 3 THEN 'AT_RISK' WHEN max(anomaly_score) >= 1 THEN 'WATCH' ELSE 'HEALTHY' END AS health_status
  FROM scores GROUP BY tenant_id, machine_id, date_trunc('hour', ts)
)
"""

SETTINGS_MERGE_SQL = DETECTION_CTES + """
SELECT tenant_id, z_score_threshold, rolling_window_readings, pack_enabled, sustained_medium_rate,
  sustained_high_rate, min_trend_windows, coverage_floor, id_prefix FROM settings_merged"""

TENANT_CALIBRATION_SQL = DETECTION_CTES + """
SELECT tenant_id, z_score_threshold, rolling_window_readings, pack_enabled, sustained_medium_rate,
  sustained_high_rate, min_trend_windows, coverage_floor FROM calibration"""

RULES_TABLE_SQL = DETECTION_CTES + """
SELECT tenant_id, sensor_name, unit, normal_min, normal_max, z_threshold, window_n, enabled, pack_enabled,
  label FROM rules"""

READINGS_ACCEPT_SQL = DETECTION_CTES + """
SELECT tenant_id, machine_id, sensor_name, ts, value, upload_id, line FROM accepted"""

READINGS_REJECTS_SQL = DETECTION_CTES + """
SELECT tenant_id, upload_id, line, code, machine_id, sensor_name, value AS raw_value, 1::BIGINT AS rejected_count
FROM classified WHERE code IS NOT NULL AND code <> 'machine_id_too_long'
UNION ALL
SELECT tenant_id, upload_id, NULL, 'machine_id_too_long', machine_id, NULL, NULL, count(*)
FROM classified WHERE code = 'machine_id_too_long' GROUP BY tenant_id, upload_id, machine_id
UNION ALL
SELECT tenant_id, upload_id, line,
  CASE WHEN conv = winner_value THEN 'duplicate_row' ELSE 'conflicting_duplicate' END,
  machine_id, sensor_name, value, 1
FROM candidates WHERE pos > 1"""

MACHINE_UPSERT_KEEP_KNOWN_SQL = DETECTION_CTES + """
SELECT tenant_id, machine_id, production_line, type, name, install_date, location, updated_at FROM machine_dim"""

ROLLING_BASELINE_SQL = DETECTION_CTES + """
SELECT tenant_id, machine_id, sensor_name, ts, value, baseline_mean, baseline_std, baseline_count FROM baseline"""

READING_FLAGS_SQL = DETECTION_CTES + """
SELECT tenant_id, machine_id, sensor_name, ts, z, z_flag, range_flag FROM flags2"""

READING_SCORES_SQL = DETECTION_CTES + """
SELECT tenant_id, machine_id, ts, flag_twf, flag_hdf, flag_pwf, flag_osf, anomaly_score,
  CASE WHEN anomaly_score >= 3 THEN 'HIGH' WHEN anomaly_score >= 1 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM scores"""

MACHINE_ANOMALIES_SQL = DETECTION_CTES + """
SELECT tenant_id, machine_id, detected_at, anomaly_score, severity, triggered_reasons FROM anomalies"""

MACHINE_HOURLY_SUMMARY_SQL = DETECTION_CTES + """
SELECT * FROM summary"""

SENSOR_HOURLY_SQL = DETECTION_CTES + """
SELECT tenant_id, machine_id, sensor_name, date_trunc('hour', ts) AS window_start, avg(value) AS avg_value,
  min(value) AS min_value, max(value) AS max_value, count(*) AS reading_count
FROM accepted GROUP BY ALL"""

SENSOR_COVERAGE_SQL = DETECTION_CTES + """
SELECT s.tenant_id, s.machine_id, s.sensor_name, s.readings, m.machine_timestamps,
  s.readings / m.machine_timestamps AS coverage, s.first_ts, s.last_ts
FROM (SELECT tenant_id, machine_id, sensor_name, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
      FROM rule_rows GROUP BY ALL) s
JOIN (SELECT tenant_id, machine_id, count(DISTINCT ts) AS machine_timestamps FROM rule_rows GROUP BY ALL) m
  USING (tenant_id, machine_id)"""
