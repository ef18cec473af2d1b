"""Demand forecasts: every product gets six months, and errors stay below those of repeating a month."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from basalt.operators.forecasts import steady_level
from basalt.plans.demand import product_demand_forecast
from tests.oracle import duck

ACTUALS = """
WITH m AS (SELECT fk_producto AS p, strftime(fk_fecha_servicio, '%Y-%m') AS month,
                  coalesce(sum(cantidad_producto), 0) AS q FROM purchases GROUP BY 1, 2),
l AS (SELECT CAST(date_trunc('month', max(fk_fecha_servicio)) AS DATE) AS last FROM purchases),
k AS (SELECT CAST(last + to_months(CAST(i AS INTEGER)) AS DATE) AS d, i FROM l, range(-3, 4) t(i))
SELECT p.pk_producto, strftime(k.d, '%Y-%m') AS month, k.i,
       CASE WHEN k.i <= 0 THEN CAST(coalesce(m.q, 0) AS BIGINT) END AS actual
FROM (SELECT DISTINCT pk_producto FROM products WHERE pk_producto IN (SELECT fk_producto FROM purchases)) p
CROSS JOIN k LEFT JOIN m ON m.p = p.pk_producto AND m.month = strftime(k.d, '%Y-%m')
"""


def test_level_ignores_single_huge_orders_and_follows_lasting_changes():
    assert steady_level(np.array([])) == 0 and steady_level(np.array([4.0])) == 4
    assert steady_level(np.array([5.0, 5, 900, 5, 5, 5, 5, 5, 5, 5, 5, 800])) == 5
    assert steady_level(np.array([5.0] * 24 + [50.0] * 9)) == 50


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_cover_all_products_and_beat_repeating_a_month(spark, data_root, tmp_path, folder):
    path = os.path.join(data_root, folder)
    rows = product_demand_forecast(spark, path, str(tmp_path / "out")).collect()
    months = duck(path).execute(ACTUALS).fetchall()
    expected = {(p, month): actual for p, month, i, actual in months if i > -3}
    assert {(r["pk_producto"], r["month"]): r["actual"] for r in rows} == expected and len(rows) == len(expected)
    assert all(math.isfinite(r["forecast"]) for r in rows)
    before = {p: actual for p, _, i, actual in months if i == -3}
    error = sum(abs(r["forecast"] - r["actual"]) for r in rows if r["actual"] is not None)
    repeated = sum(abs(before[r["pk_producto"]] - r["actual"]) for r in rows if r["actual"] is not None)
    assert error <= repeated
    report = spark.read.option("header", True).csv(str(tmp_path / "out" / "error")).first()
    assert float(report["forecast_error"]) == pytest.approx(error)
    assert float(report["repeated_month_error"]) == pytest.approx(repeated)
