"""Experiment store and registry replay against a brute-force event replay."""

from __future__ import annotations

import datetime as dt

import pytest

from basalt.operators import experiments as X
from basalt.plans import runs
from basalt.sources.tables import read_table


def _replay(events):
    """Apply registry events one by one, as the log describes them."""
    state = {}
    aliases = {}
    for e in sorted(events, key=lambda e: (e["event_time"], e["event_id"])):
        key = (e["model_name"], e["version"])
        kind = e["event_type"]
        if kind == "CREATED":
            state[key] = {"stage": "None", "run_id": e["run_id"]}
        elif kind == "STAGE_TRANSITION":
            if key in state:
                state[key]["stage"] = e["stage"]
            else:
                state.setdefault(("pending",) + key, e["stage"])
        elif kind == "DELETED":
            if key in state and state[key]["stage"] == "Archived":
                del state[key]
                for a in [a for a, v in aliases.items() if v == key]:
                    del aliases[a]
        elif kind == "ALIAS_SET":
            aliases[(e["model_name"], e["alias"].strip().lower())] = key
        elif kind == "ALIAS_DELETED":
            name = (e["model_name"], e["alias"].strip().lower())
            if aliases.get(name) == key:
                del aliases[name]
    out = {}
    for key, s in state.items():
        if key[0] == "pending":
            continue
        names = sorted(a[1] for a, v in aliases.items() if v == key)
        out[key] = (s["stage"], names, s["run_id"])
    latest = {}
    for (m, v) in out:
        latest[m] = max(latest.get(m, v), v)
    return {k: (*v, latest[k[0]] == k[1]) for k, v in out.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_registry_state_matches_replay(spark, data_root, scale):
    events = read_table(spark, f"{data_root}/{scale}", "model_events")
    got = {(r["model_name"], r["version"]): (r["stage"], list(r["aliases"]), r["run_id"], r["is_latest"])
           for r in X.registry_state(events).collect()}
    want = _replay([r.asDict() for r in events.collect()])
    assert got == want


def test_run_store_refuses_recorded_ids(spark, tmp_path):
    runs = X.make_run_records(spark, [
        {"run_id": "r1", "params": {"model": "gbt"}, "metrics": {"rmse": 3.0}},
        {"run_id": "r2", "params": {"model": "lr"}, "metrics": {"rmse": 2.0}},
    ])
    store = X.RunStore(spark, str(tmp_path / "runs"))
    store.append(runs)
    with pytest.raises(ValueError):
        store.append(runs)
    back = {r["run_id"]: r for r in store.read().collect()}
    assert back["r1"]["params"] == {"model": "gbt"} and back["r2"]["metrics"] == {"rmse": 2.0}


def test_first_entry_of_repeated_key_wins(spark):
    df = spark.createDataFrame([([("a", 1.0), ("b", 2.0), ("a", 3.0)],)],
                               "m array<struct<key:string,value:double>>")
    assert df.select(X.as_map("m")).first()[0] == {"a": 1.0, "b": 2.0}
    assert df.select(X.entry_value("m", "a")).first()[0] == 1.0


def test_each_device_is_routed_to_its_newest_finished_run(spark, tmp_path):
    day = [dt.datetime(2024, 1, d, 1, 2, 3, 456789) for d in range(1, 8)]

    def run(name, end, start=day[0], status="FINISHED", tags=(("device", "5"),), params=(("model", "gbt"),), metrics=()):
        return (name, 1, None, None, status, start, end, 1, list(params), list(metrics), list(tags))

    rows = [run("a", day[1]), run("b", day[3], day[1]), run("c", day[3], day[2], metrics=[("r2", 0.5), ("r2", 0.1), (None, 1.0), ("R2", None)]),
            run("d", day[3], day[2], params=[("Model", "x")], metrics=[("r2", 0.25)], tags=[("source", "x"), ("device", "5"), ("device", "6")]),
            run("e", None), run("f", day[5], status="FAILED"), run("g", day[5], tags=[("device", None), ("device", "9")]),
            run("h", day[4], tags=[(None, "5"), ("device", " 5")], params=[("model", None), ("model", "y")]), run("i", day[6], tags=[])]
    log = runs.write_run_log(spark.createDataFrame(rows, runs.RUN_LOG), str(tmp_path / "log"))
    assert runs.read_run_log(spark, log).orderBy("run_id").collect() == spark.createDataFrame(rows, runs.RUN_LOG).collect()
    found = {r["device"]: tuple(r)[1:] for r in runs.device_routes(runs.read_run_log(spark, log)).collect()}
    assert found == {"5": ("d", 1, day[3], None, {"r2": 0.25}), " 5": ("h", 1, day[4], None, {})}
    without_d = runs.device_routes(runs.read_run_log(spark, log).where("run_id <> 'd'")).where("device = '5'").first()
    assert (without_d["run_id"], without_d["model"], without_d["metrics"]) == ("c", "gbt", {"r2": 0.5, "R2": None})
