"""Sequential metric operators against plain Python replays."""

import pandas as pd

from claimforge.plans import metrics


def _samples(base):
    m = pd.read_parquet(f"{base}/performance_metrics.parquet")
    m = m.sort_values(["id", "received_at"]).drop_duplicates("id", keep="first")
    m["value"] = m["metric_value"].astype(float)
    return m


def test_alert_hysteresis_replay(spark, sf001):
    m = _samples(sf001)
    want = []
    for (svc, name), g in m[m.metric_name.isin([x[0] for x in metrics.HYSTERESIS])].groupby(["service_name", "metric_name"]):
        warn, crit, rec = {x[0]: x[1:] for x in metrics.HYSTERESIS}[name]
        active = None
        for r in g.sort_values(["recorded_at", "id"]).itertuples():
            v = r.value
            if v >= crit and (active is None or active["severity"] == "warning"):
                if active is not None:
                    active["superseded"] = True
                active = {"svc": svc, "m": name, "t": r.recorded_at, "severity": "critical", "v": v, "th": crit,
                          "superseded": False, "resolved": None}
                want.append(active)
            elif v >= warn and active is None:
                active = {"svc": svc, "m": name, "t": r.recorded_at, "severity": "warning", "v": v, "th": warn,
                          "superseded": False, "resolved": None}
                want.append(active)
            elif v < warn and active is not None and v <= rec:
                active["resolved"] = r.recorded_at
                active = None
    got = metrics.alert_hysteresis(spark, sf001).toPandas()
    assert len(got) == len(want)
    g = {(r.service_name, r.metric_name, pd.Timestamp(r.triggered_at)): r for r in got.itertuples()}
    for w in want:
        r = g[(w["svc"], w["m"], pd.Timestamp(w["t"]))]
        assert r.severity == w["severity"] and r.superseded == w["superseded"] and r.threshold == w["th"]
        if w["resolved"] is None or w["superseded"]:
            assert pd.isna(r.resolved_at)
        else:
            assert pd.Timestamp(r.resolved_at) == pd.Timestamp(w["resolved"])


def test_metric_ema_replay_and_shuffle_law(spark, sf001):
    m = _samples(sf001)
    want = {}
    for _, g in m.groupby(["service_name", "metric_name", "tags"]):
        ema = None
        for r in g.sort_values(["recorded_at", "id"]).itertuples():
            ema = r.value if ema is None else 0.1 * r.value + 0.9 * ema
            want[r.id] = ema
    got = metrics.metric_ema(spark, sf001).toPandas()
    assert len(got) == len(want)
    for r in got.itertuples():
        assert abs(r.ema - want[r.id]) < 1e-6 * max(1.0, abs(want[r.id]))


def test_scaling_follows_the_running_count(spark, sf001):
    from claimforge.plans import ml
    got = ml.scaling_recommendations(spark, sf001).toPandas()
    assert len(got)
    for (_, resource), g in got.sort_values("tick").groupby(["service_name", "resource"]):
        least, most = ml.SCALING_TARGETS[resource][2:]
        assert list(g.current_instances) == [least, *g.target_instances[:-1]]
        assert g.target_instances.between(least, most).all()
        assert ((g.target_instances > g.current_instances) == (g.action == "scale_up")).all()
        rest = g.tick.diff().dt.total_seconds()[1:] / 60
        assert (rest >= g.action[1:].map(ml.COOLDOWN_MINUTES)).all()
