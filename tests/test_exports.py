"""Raw exports against their rules in plain Python: readings, problems, reports, pages, profiles and machines."""

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pytest

from fleetspark.functions.units import UNIT_ALIASES, UNITS
from fleetspark.operators.telemetry import (ingest_quality_checks, reading_deltas_at, telemetry_clean,
                                            telemetry_hourly_summary_at, telemetry_scores_at)
from fleetspark.sources import Tables

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
INFINITE = re.compile(r"[+-]?(inf|infinity)", re.I)
ISO = re.compile(r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?(Z|[+-]\d\d:\d\d)?")


def converted(value, source, target):
    """The value in another unit; None if the units don't fit."""
    source, target = (UNIT_ALIASES.get(u.strip(), u.strip()) for u in (source, target))
    if source == target:
        return value
    if source not in UNITS or target not in UNITS or UNITS[source][0] != UNITS[target][0]:
        return None
    return ((value * UNITS[source][1] + UNITS[source][2]) - UNITS[target][2]) / UNITS[target][1]


def parsed_time(text, pattern=None):
    try:
        if pattern:
            found = dt.datetime.strptime(text, pattern)
            return found if found.strftime(pattern) == text else None
        found = dt.datetime.fromisoformat(text) if ISO.fullmatch(text) else None
    except ValueError:
        return None
    return found and (found.astimezone(dt.timezone.utc).replace(tzinfo=None) if found.tzinfo else found)


def test_telemetry_deltas_hours_and_gates(spark, sf_dir):
    t = Tables(spark, sf_dir)
    rows, before = sorted(telemetry_clean(t.telemetry).collect(), key=lambda r: (r.tenant_id, r.machine_id, r.ts)), None
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reading_deltas_at(spark, sf_dir).collect()}
    scores = {(r.tenant_id, r.machine_id, r.ts): r.anomaly_score for r in telemetry_scores_at(spark, sf_dir).collect()}
    assert len(found) == len(rows) == len(scores)
    hours = defaultdict(list)
    for r in rows:
        same = before and (before.tenant_id, before.machine_id) == (r.tenant_id, r.machine_id)
        expected = (r.torque_nm - before.torque_nm, r.tool_wear_min - before.tool_wear_min) if same else (None, None)
        assert found[r.tenant_id, r.machine_id, r.ts] == expected
        hours[r.tenant_id, r.machine_id, r.ts.replace(minute=0, second=0, microsecond=0)].append(r)
        before = r
    summary = telemetry_hourly_summary_at(spark, sf_dir).collect()
    assert len(summary) == len(hours)
    for s in summary:
        mine = hours[s.tenant_id, s.machine_id, s.window_start]
        score = [scores[r.tenant_id, r.machine_id, r.ts] for r in mine]
        assert s.window_end - s.window_start == dt.timedelta(hours=1)
        assert (s.reading_count, s.anomalous_reading_count, s.max_anomaly_score) == (
            len(mine), sum(x > 0 for x in score), max(score))
        assert s.health_status == ("AT_RISK" if max(score) >= 3 else "WATCH" if max(score) else "HEALTHY")
        assert s.tool_wear_min == max(r.tool_wear_min for r in mine)
        for name, c in (("avg_air_temp_k", "air_temperature_k"), ("avg_torque_nm", "torque_nm"),
                        ("avg_defect_rate", "defect_rate"), ("avg_production_rate", "production_rate")):
            told = [r[c] for r in mine if r[c] is not None]
            assert s[name] == (pytest.approx(sum(told) / len(told)) if told else None)
    checks = {(r.table_name, r.check, r.column_name): (r.observed, r.threshold, r.passed)
              for r in ingest_quality_checks(t.telemetry, t.failure_reference).collect()}
    raw = t.telemetry.collect()
    assert checks["telemetry", "row_count", None] == (len(raw), 100000, len(raw) >= 100000)
    assert checks["failure_reference", "row_count", None] == (t.failure_reference.count(), 9000, True)
    nulls = sum(r.torque_nm is None for r in raw)
    assert len(checks) == 9 and checks["telemetry", "null_count", "torque_nm"] == (nulls, 0, nulls == 0)
