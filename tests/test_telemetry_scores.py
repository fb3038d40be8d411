"""Wide telemetry scores against a brute-force pandas computation, row by row."""

import math

import numpy as np
import pandas as pd

from fleetspark.operators.telemetry import MEASURES, TelemetryRun
from fleetspark.sources import Tables


def brute_force(clean: pd.DataFrame, rules: pd.DataFrame, pack: pd.DataFrame) -> dict:
    out = {}
    rules = rules[rules["enabled"] & rules["sensor_name"].isin(MEASURES)]
    packs = pack.set_index("tenant_id")
    for (tenant, machine), g in clean.sort_values("ts").groupby(["tenant_id", "machine_id"]):
        g = g.reset_index(drop=True)
        rs = rules[rules["tenant_id"] == tenant]
        p = packs.loc[tenant] if tenant in packs.index else None
        for i, row in g.iterrows():
            score = 0
            if p is not None and p["pack_enabled"]:
                wear, torque, rpm = row["tool_wear_min"], row["torque_nm"], row["rotational_speed_rpm"]
                power = torque * rpm * 2 * math.pi / 60
                diff = row["process_temperature_k"] - row["air_temperature_k"]
                limit = {"L": 11000.0, "M": 12000.0}.get(row["type"], 13000.0)
                score += int(p["twf_wear_min_minutes"] <= wear <= p["twf_wear_max_minutes"])
                score += int(diff < p["hdf_temp_diff_k"] and rpm < p["hdf_rotational_speed_rpm"])
                score += int(power < p["pwf_min_power_w"] or power > p["pwf_max_power_w"])
                score += int(wear * torque > limit)
            for _, r in rs.iterrows():
                v = row[r["sensor_name"]]
                if v is None or (isinstance(v, float) and math.isnan(v)):
                    continue
                n = int(r["window_n"])
                prev = g.loc[max(0, i - n):i - 1, r["sensor_name"]].dropna()
                std = prev.std(ddof=1) if len(prev) >= 2 else None
                mean = prev.mean() if len(prev) else None
                z = (v - mean) / std if std is not None and not np.isnan(std) and std > 0.01 else 0.0
                score += int(abs(z) > r["z_threshold"])
                lo, hi = r["normal_min"], r["normal_max"]
                score += int((lo is not None and not pd.isna(lo) and v < lo) or (hi is not None and not pd.isna(hi) and v > hi))
            out[(tenant, machine, row["ts"])] = score
    return out


def test_telemetry_scores_match_brute_force(spark, small_dir):
    run = TelemetryRun(Tables(spark, small_dir))
    clean = run.clean.toPandas()
    expected = brute_force(clean, run.rules.toPandas(), run.pack.toPandas())
    got = {(r.tenant_id, r.machine_id, pd.Timestamp(r.ts)): r.anomaly_score for r in run.scores().collect()}
    expected = {(t, m, pd.Timestamp(ts)): s for (t, m, ts), s in expected.items()}
    assert got.keys() == expected.keys()
    bad = [k for k in got if got[k] != expected[k]]
    assert not bad, bad[:5]
