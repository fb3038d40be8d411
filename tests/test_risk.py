"""Fleet risk against its rule in plain Python, and its replay against fleet risk of the past."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from fleetspark.operators import risk
from fleetspark.operators.machines import machine_upsert_keep_known
from fleetspark.operators.risk import Evidence, fleet_risk
from fleetspark.session import materialize
from fleetspark.sources import Tables

ORDER = ["HIGH", "UNKNOWN", "MEDIUM", "LOW"]


@pytest.fixture(scope="module")
def past(spark, sf_dir):
    t = Tables(spark, sf_dir)
    ev = Evidence(t)
    return t, materialize(ev.detection.summary), materialize(ev.detection.anomalies), ev.calibration


def plain_risk(windows, events, limits):
    """(risk, rate, recent_high) from a machine's windows and anomalies in time order."""
    if not windows and not events:
        return "UNKNOWN", None, False
    trend = windows[-24:]
    readings = sum(w.reading_count for w in trend)
    rate = None
    if len(trend) >= limits.min_trend_windows and readings:
        rate = sum(w.anomalous_reading_count for w in trend) / readings
    recent = {e.severity for e in events if not trend or e.detected_at >= trend[0].window_start}
    status = windows[-1].health_status if windows else None
    if status == "AT_RISK" or "HIGH" in recent or (rate is not None and rate >= limits.sustained_high_rate):
        level = "HIGH"
    elif (rate >= limits.sustained_medium_rate) if rate is not None else (status == "WATCH" or "MEDIUM" in recent):
        level = "MEDIUM"
    else:
        level = "LOW"
    return level, rate, "HIGH" in recent


def by_machine(rows, at):
    found = {}
    for r in sorted(rows.collect(), key=lambda r: r[at]):
        found.setdefault((r.tenant_id, r.machine_id), []).append(r)
    return found


def test_fleet_risk(past):
    t, summary, anomalies, calibration = past
    limits = {r.tenant_id: r for r in calibration.collect()}
    windows, events = by_machine(summary, "window_start"), by_machine(anomalies, "detected_at")
    machines = machine_upsert_keep_known(t.machines)
    found = fleet_risk(machines, summary, anomalies, calibration).collect()
    assert {(r.tenant_id, r.machine_id) for r in found} == (
        {(r.tenant_id, r.machine_id) for r in machines.collect()} | set(windows))
    ranks = {}
    for r in found:
        key = (r.tenant_id, r.machine_id)
        mine = windows.get(key, [])
        level, rate, high = plain_risk(mine, events.get(key, []), limits[r.tenant_id])
        assert (r.risk_level, r.anomalous_rate, r.recent_high) == (level, pytest.approx(rate), high)
        assert r.flagged == (level != "LOW")
        latest = -mine[-1].max_anomaly_score if mine else 1
        total = -sum(w.anomalous_reading_count for w in mine[-24:]) if mine else 1
        ranks.setdefault(r.tenant_id, []).append(((ORDER.index(level), latest, total, r.machine_id), r.fleet_rank))
    for rows in ranks.values():
        assert [rank for _, rank in sorted(rows)] == list(range(1, len(rows) + 1))


PHRASES = {"TWF": "ai4i twf failure window", "HDF": "heat dissipation failure pattern",
           "PWF": "power outside safe operating band", "OSF": "overstrain",
           "RNF": "statistically unlike this machine's recent history"}


def plain_modes(text):
    named = {w.upper() for w in re.findall(r"\b(?:TWF|HDF|PWF|OSF|RNF)\b", text, re.I)}
    return sorted(named | {m for m, phrase in PHRASES.items() if phrase in text.lower()})


@pytest.fixture(scope="module")
def hourly(spark, past):
    rows = materialize(Evidence(past[0]).detection.sensor_hourly)
    return rows, {(r.tenant_id, r.machine_id, r.sensor_name, r.window_start): r.avg_value for r in rows.collect()}


def test_recent_against_baseline(past, hourly):
    windows = {k: w[::-1] for k, w in by_machine(past[1], "window_start").items() if len(w) >= 48}
    found = {(r.tenant_id, r.machine_id): r for r in risk.recent_vs_baseline(past[1], hourly[0]).collect()}
    assert set(found) == set(windows) and found
    for key, w in windows.items():
        expected = []
        for part in (w[:24], w[24:192]):
            defects = [(hourly[1][*key, "defect_rate", x.window_start], x.reading_count) for x in part
                       if (*key, "defect_rate", x.window_start) in hourly[1]]
            readings = sum(x.reading_count for x in part)
            expected.append((sum(x.anomalous_reading_count for x in part) / readings if readings else None,
                             sum(d * n for d, n in defects) / sum(n for _, n in defects) if defects else None))
        r = found[key]
        assert (r.recent_anomalous_rate, r.recent_defect_rate) == pytest.approx(expected[0])
        assert (r.baseline_anomalous_rate, r.baseline_defect_rate) == pytest.approx(expected[1])
        ratio = expected[0][0] / expected[1][0] if expected[1][0] else None
        times = None if ratio is None else float(Decimal(repr(ratio)).quantize(Decimal("0.1"), ROUND_HALF_UP))
        note = None if times is None else "spike" if times >= 1.5 else "drop" if times <= 0.67 else "within noise"
        assert (r.multiplier, r.note, r.baseline_days) == (times, note, round(len(w[24:192]) / 24, 1))


def test_trend_delta(past, hourly):
    expected = {}
    for key, w in by_machine(past[1], "window_start").items():
        for metric in ("defect_rate", "production_rate"):
            ends = [hourly[1].get((*key, metric, x.window_start)) for x in (w[-24:][0], w[-1])]
            if len(w) > 1 and None not in ends and abs(ends[1] - ends[0]) >= 1e-9:
                expected[*key, metric] = (*ends, ends[1] - ends[0], "up" if ends[1] > ends[0] else "down")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in risk.trend_delta(past[1], hourly[0]).collect()}
    assert found == expected and found


def risk_documents(t):
    from fleetspark.operators.documents import valid_documents
    return valid_documents(t.maint_docs)
