"""Fleet, history and shape queries against their DuckDB reference statements."""

import pytest

from fleetspark.operators import fleet, fleet_sql as q, readings, shapes
from tests.conftest import assert_same_rows, duck, spark_rows

CASES = [
    ("summary_history", fleet.summary_history_at, q.SUMMARY_HISTORY_SQL),
    ("machine_health", fleet.machine_health_at, q.MACHINE_HEALTH_SQL),
    ("anomaly_history", fleet.anomaly_history_at, q.ANOMALY_HISTORY_SQL),
    ("fleet_status", fleet.fleet_status_at, q.FLEET_STATUS_SQL),
    ("fleet_trend", fleet.fleet_trend_at, q.FLEET_TREND_SQL),
    ("fleet_recent_high", fleet.fleet_recent_high_at, q.FLEET_RECENT_HIGH_SQL),
    ("inspection_ranking", fleet.inspection_ranking_at, q.INSPECTION_RANKING_SQL),
    ("readings_history", fleet.readings_history_at, q.READINGS_HISTORY_SQL),
    ("machine_totals", fleet.machine_totals_at, q.MACHINE_TOTALS_SQL),
    ("machine_list", fleet.machine_list_at, q.MACHINE_LIST_SQL),
    ("enrich_machines", shapes.enrich_machines_at, q.ENRICH_MACHINES_SQL),
    ("readings_pivot_wide", shapes.readings_pivot_wide_at, q.READINGS_PIVOT_WIDE_SQL),
    ("run_metrics", readings.run_metrics_at, q.RUN_METRICS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, name, fn, sql):
    actual = fn(spark, sf_dir)
    expected = duck(sf_dir).execute(sql).fetchdf()
    assert_same_rows(spark_rows(actual), expected, list(actual.columns), tol=1e-7)
