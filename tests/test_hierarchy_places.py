"""Trees of runs, nearest places, device monitoring, lapses and promotion against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import numpy as np
import pytest

from basalt.operators.experiments import RunStore
from basalt.operators.hierarchy import top_ancestors
from basalt.operators.metrics import area_under_curves
from basalt.operators.models import ModelRegistry
from basalt.operators.near_places import nearest_places
from basalt.plans import churn_promotion, devices, lapse, listings, runs
from basalt.sources.tables import read_table


def _top(node, parents):
    path = [node]
    while parents.get(path[-1]) in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    after = parents.get(path[-1])
    if after not in parents:
        return path[-1], len(path) - 1
    head = min(path[path.index(after):])
    return head, path.index(head)


def test_top_ancestors_of_chains_loops_and_strays(spark):
    rng = random.Random(5)
    parents = {f"c{i:03}": f"c{i - 1:03}" if i else None for i in range(70)}
    parents |= {f"t{i}": rng.choice([None, "gone", *[f"t{j}" for j in range(i)]]) for i in range(60)}
    parents |= {"self": "self", "x1": "x2", "x2": "x3", "x3": "x1", "y1": "x2", "a0": "y1", "z1": "self"}
    parents |= {f"l{i:02}": f"l{(i + 7) % 20:02}" for i in range(20)}
    table = spark.createDataFrame(list(parents.items()), "node string, parent string")
    found = {r["node"]: (r["top"], r["depth"]) for r in top_ancestors(table).collect()}
    assert found == {node: _top(node, parents) for node in parents}
    assert top_ancestors(table.limit(0)).count() == 0


def test_campaigns_report_their_best_finished_run(spark):
    def run(name, parent, rmse, status="FINISHED", params=(("depth", "3"),)):
        return (name, ord(name[0]), parent, None, status, None, None, 1, list(params), [("r2", 9.0), *[("rmse", x) for x in rmse]], [])

    table = spark.createDataFrame([
        run("a", None, []), run("b", "a", [2.0, 0.1], params=[("k", "1"), ("k", "2"), (None, "x")]), run("c", "b", [2.0]),
        run("d", "c", [1.0], "FAILED"), run("e", "b", [math.nan]), run("f", "gone", [None]), run("g", "h", [5.0]), run("h", "g", [4.0])],
        runs.RUN_LOG)
    assert {tuple(r)[:7]: r["best_params"] for r in runs.campaigns(table).collect()} == {
        ("a", 97, 5, 3, 1, "b", 2.0): {"k": "1"}, ("f", 102, 1, 0, 0, None, None): None,
        ("g", 103, 2, 1, 0, "h", 4.0): {"depth": "3"}}


def _km(a, b):
    p, q = ([math.cos(math.radians(la)) * math.cos(math.radians(lo)), math.cos(math.radians(la)) * math.sin(math.radians(lo)),
             math.sin(math.radians(la))] for la, lo in (a, b))
    return 2 * 6371 * math.asin(min(1, math.dist(p, q) / 2))


def test_nearest_places_equal_brute_force_in_crowds_and_deserts(spark):
    rng = random.Random(3)
    spots = [(41 + rng.gauss(0, 0.01), 2 + rng.gauss(0, 0.01)) for _ in range(150)]
    spots += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    spots += [(0.0, 179.9999), (0.0, -179.9999), (90.0, 10.0), (89.9999, -170.0)] + [(41.0, 2.0)] * 40
    rows = [(i, "a" if i % 4 else "b", *spot, float(i)) for i, spot in enumerate(spots)]
    rows += [(1000, "few", 1.0, 1.0, 1.0), (1001, "few", 1.0, 3.0, 2.0), (1002, "alone", 1.0, 1.0, 1.0), (1003, "a", None, 1.0, 1.0),
             (1004, None, 41.0, 2.0, 1.0)]
    table = spark.createDataFrame(rows, "id long, kind string, latitude double, longitude double, price double")
    found = {r["id"]: [(x["key"], x["km"]) for x in r["near"]] for r in nearest_places(table, "id", ["kind"], 5, value="price").collect()}
    assert len(found) == len(rows) and found[1002] == found[1003] == found[1004] == []
    for key, kind, lat, lon, _ in rows[:-2]:
        others = sorted((round(_km((lat, lon), r[2:4]), 6), r[0]) for r in rows[:-2] if r[1] == kind and r[0] != key)[:5]
        assert [k for k, _ in found[key]] == [k for _, k in others]
        assert [d for _, d in found[key]] == pytest.approx([d for d, _ in others], abs=1e-5)


def test_nearest_places_are_never_broadcast(spark):
    rows = [(i, "a", 41 + i * 0.001, 2.0, 1.0) for i in range(20)]
    table = spark.createDataFrame(rows, "id long, kind string, latitude double, longitude double, price double")
    near = nearest_places(table, "id", ["kind"], 5, value="price")
    near.collect()
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comparables_of_every_listing(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = {r["id"]: r for r in listings.clean_listings(spark, path).collect()}
    found = {r["id"]: r for r in listings.listings_comparables(spark, path).collect()}
    assert set(found) == set(rows)
    for key, row in rows.items():
        near = sorted((round(_km((row["latitude"], row["longitude"]), (o["latitude"], o["longitude"])), 6), o["id"], o["price"])
                      for o in rows.values() if o["id"] != key and o["room_type"] == row["room_type"]
                      and o["accommodates"] == row["accommodates"])[:10]
        got = found[key]
        assert got["comparables"] == len(near)
        if near:
            median = sorted(price for *_, price in near)[(len(near) - 1) // 2]
            assert (got["radius_km"], got["median_price"], got["price_ratio"]) == pytest.approx((near[-1][0], median, row["price"] / median), abs=1e-5)
        else:
            assert got["radius_km"] is got["median_price"] is got["price_ratio"] is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_device_errors_by_month(spark, data_root, folder):
    path, cutoff = os.path.join(data_root, folder), dt.datetime(2024, 1, 1)
    by_device = {}
    for r in read_table(spark, path, "readings").collect():
        x = [r[c] for c in devices.FEATURES]
        if None not in x:
            by_device.setdefault(r["device_id"], []).append((r["ts"].replace(tzinfo=None), [1.0, *x], r["label"]))
    expected = {}
    for device, rows in by_device.items():
        past = [r for r in rows if r[0] < cutoff]
        if past:
            x, y = np.array([r[1] for r in past]), np.array([r[2] for r in past])
            weights = np.linalg.lstsq(x, y, rcond=None)[0]
            for month in {f"{r[0]:%Y-%m}" for r in rows if r[0] >= cutoff}:
                errors = [(r[2] - np.dot(weights, r[1])) ** 2 for r in rows if f"{r[0]:%Y-%m}" == month]
                expected[device, month] = (len(errors), np.mean(errors), np.mean((x @ weights - y) ** 2))
    found = {(r["device_id"], r["month"]): tuple(r)[2:] for r in devices.device_model_monitor(spark, path).collect()}
    assert set(found) == set(expected)
    assert all(found[k] == pytest.approx(expected[k], rel=1e-6) for k in found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lapses_are_foreseen_without_later_lines(spark, data_root, tmp_path, folder):
    lines = read_table(spark, os.path.join(data_root, folder), "purchases").select("fk_cliente", "fk_fecha_servicio").cache()
    result = lapse.predict_lapses(lines, 180, str(tmp_path / "all"))
    latest = max(r[1] for r in lines.collect())
    earlier = latest - dt.timedelta(days=180)
    last, first = {}, {}
    for customer, day in lines.collect():
        last[customer], first[customer] = max(day, last.get(customer, day)), min(day, first.get(customer, day))
    expected = {(latest, c): None for c in last} | {(earlier, c): last[c] <= earlier for c in last if first[c] <= earlier}
    rows = result.collect()
    assert len(rows) == len(expected) and {(r["as_of"], r["fk_cliente"]): r["lapsed"] for r in rows} == expected
    assert all(0 <= r["lapse_probability"] <= 1 for r in rows)
    assert area_under_curves(result.where("lapsed IS NOT NULL"), "lapsed", "lapse_probability")["areaUnderROC"] >= 0.55
    # what was known earlier gives the same predictions for that day
    known = lines.where(lines["fk_fecha_servicio"] <= earlier).unionByName(
        spark.createDataFrame([(-1, latest)], "fk_cliente long, fk_fecha_servicio date"))
    again = {r["fk_cliente"]: r["lapse_probability"] for r in lapse.predict_lapses(known, 180, str(tmp_path / "known")).collect()
             if r["as_of"] == earlier}
    assert again == pytest.approx({r["fk_cliente"]: r["lapse_probability"] for r in rows if r["as_of"] == earlier})


def test_lapses_of_a_single_day_and_of_no_lines(spark, tmp_path):
    line = spark.createDataFrame([(1, dt.date(2024, 5, 1))], "fk_cliente long, fk_fecha_servicio date")
    assert [tuple(r) for r in lapse.predict_lapses(line, 180, str(tmp_path / "one")).collect()] == [(dt.date(2024, 5, 1), 1, 0.5, None)]
    assert lapse.predict_lapses(line.limit(0), 180, str(tmp_path / "none")).count() == 0


def test_only_a_better_churn_model_is_promoted(spark, sf001, tmp_path):
    registry = ModelRegistry(spark, f"{tmp_path}/run/registry", RunStore(spark, f"{tmp_path}/run/runs"))
    champion = 1
    for version in (2, 3):
        rows = {r["role"]: r for r in churn_promotion.churn_retrain_promote(spark, sf001, str(tmp_path)).collect()}
        better = rows["challenger"]["f1"] > rows["champion"]["f1"]
        assert rows["challenger"]["promoted"] == better and not rows["champion"]["promoted"]
        assert rows["champion"]["n_test"] == rows["challenger"]["n_test"] > 0
        champion = version if better else champion
        state = {r["version"]: r["aliases"] for r in registry.state().collect()}
        assert max(state) == version and [v for v, names in state.items() if "champion" in names] == [champion]
    # the same model trained again is no better than itself
    assert not (better and champion == 3)
