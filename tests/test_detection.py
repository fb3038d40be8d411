"""Detection queries against the independent DuckDB statement of their results."""

import pytest

from fleetspark.operators import detection_sql as q
from fleetspark.operators import detect, machines, readings, settings
from tests.conftest import assert_same_rows, duck, spark_rows

CASES = [
    ("settings_merge", settings.settings_merge_at, q.SETTINGS_MERGE_SQL),
    ("tenant_calibration", settings.tenant_calibration_at, q.TENANT_CALIBRATION_SQL),
    ("rules_table", settings.rules_table_at, q.RULES_TABLE_SQL),
    ("machine_upsert_keep_known", machines.machine_upsert_keep_known_at, q.MACHINE_UPSERT_KEEP_KNOWN_SQL),
    ("readings_accept", readings.readings_accept_at, q.READINGS_ACCEPT_SQL),
    ("readings_rejects", readings.readings_rejects_at, q.READINGS_REJECTS_SQL),
    ("rolling_baseline", detect.rolling_baseline_at, q.ROLLING_BASELINE_SQL),
    ("reading_flags", detect.reading_flags_at, q.READING_FLAGS_SQL),
    ("reading_scores", detect.reading_scores_at, q.READING_SCORES_SQL),
    ("machine_anomalies", detect.machine_anomalies_at, q.MACHINE_ANOMALIES_SQL),
    ("machine_hourly_summary", detect.machine_hourly_summary_at, q.MACHINE_HOURLY_SUMMARY_SQL),
    ("sensor_hourly", detect.sensor_hourly_at, q.SENSOR_HOURLY_SQL),
    ("sensor_coverage", detect.sensor_coverage_at, q.SENSOR_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, fn, sql):
    actual = fn(spark, sf_dir)
    expected = duck(sf_dir).execute(sql).fetchdf()
    assert_same_rows(spark_rows(actual), expected, list(actual.columns), tol=1e-7)
