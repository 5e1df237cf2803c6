"""Forecast bands, breaks and nowcasts against plain calculations. All series are made up."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pytest

from vitalis.plans import trends

FEATURES = "anio int, mes int, departamento string, causa_capitulo string, defunciones long"


def months(first: int, last: int) -> list[tuple[int, int]]:
    return [(y, m) for y in range(first, last + 1) for m in range(1, 13)]


def design(when: list[tuple[int, int]]) -> np.ndarray:
    """A column per calendar month and one for the trend."""
    return np.array([[float(m == k) for k in range(1, 13)] + [y + m / 12 - 2020] for y, m in when])


def test_breaks_match_least_squares(spark):
    pick, rows = random.Random(1), []
    for dep, jump in (("A", 50), ("B", None), ("C", 108), ("D", 12)):
        for k, (y, m) in enumerate(months(2015, 2024)):
            n = 20 + m + k // 5 + pick.randrange(8) + (30 if jump is not None and k >= jump else 0)
            rows += [(y, m, dep, "x", n - 5), (y, m, dep, "x", 5)] if k % 7 else []
    rows += [(2019, 1, "E", "one", 4), (2030, 1, "F", "x", 4)] + [(y, m, "G", "even", m) for y, m in months(2015, 2024)]
    got = {r["departamento"]: r for r in trends.structural_breaks(spark.createDataFrame(rows, FEATURES)).collect()}
    assert set(got) == set("ABCDEG") and tuple(got["G"])[2:] == (None, None, None)
    when = months(2015, 2024)
    for dep in "ABCDE":
        y = np.array([sum(r[4] for r in rows if r[:3] == (*w, dep)) for w in when], float)
        x = design(when)
        left = lambda x: ((y - x @ np.linalg.lstsq(x, y, rcond=None)[0]) ** 2).sum()
        sums = {t: left(np.column_stack([x, np.arange(120) >= t])) for t in range(12, 109)}
        whole, best = left(x), min(sums.values())
        t = min(t for t, s in sums.items() if s <= best + whole / 1e9)
        step = np.column_stack([x, np.arange(120) >= t])
        assert got[dep]["break_month"] == date(2015 + t // 12, t % 12 + 1, 1)
        assert got[dep]["level_change"] == pytest.approx(np.linalg.lstsq(step, y, rcond=None)[0][-1], abs=1e-6)
        assert got[dep]["share_explained"] == pytest.approx(1 - sums[t] / whole, abs=1e-6)


def test_forecasts_add_up_and_bands_hold_nine_years_of_ten(spark):
    pick, rows = random.Random(2), [(2021, 1, "A", "old", 3)]
    for y, m in months(2022, 2024):
        rows += [(y, m, "A", "x", 50 + 3 * (y - 2022) + pick.randrange(30))] + [(y, m, "B", "y", pick.randrange(1, 9))] * (m != 2)
    table = spark.createDataFrame(rows, FEATURES)
    got = {(r["causa_capitulo"], r["anio"]): tuple(r)[2:] for r in trends.forecast_by_cause(table).collect()}
    assert got == {(r["causa_capitulo"], r["anio"]): tuple(r)[2:] for r in trends.forecast_by_cause(table).collect()}
    when = months(2022, 2024)
    for year in (2025, 2026, 2027):
        assert got["Todas", year][0] == pytest.approx(sum(got[c, year][0] for c in ("x", "y", "old")))
        assert got["old", year] == (0.0, 0.0, 0.0)
        for cause in "xy":
            y = np.array([sum(r[4] for r in rows if r[:2] == w and r[3] == cause) for w in when], float)
            x = design(when)
            x[:, 12] = [w[0] - 2022 for w in when]  # the trend runs over years
            fit = np.linalg.lstsq(x, y, rcond=None)[0]
            total = fit[:12].sum() + 12 * fit[12] * (year - 2022)
            assert got[cause, year][0] == pytest.approx(total)
            sums = total + np.random.default_rng(5).choice(y - x @ fit, (400_000, 12)).sum(axis=1)
            low, high = got[cause, year][1:]
            assert (sums < low - 1e-9).mean() < 0.06 and (sums <= low + 1e-9).mean() > 0.04
            assert (sums > high + 1e-9).mean() < 0.06 and (sums >= high - 1e-9).mean() > 0.04


def test_a_missing_month_leaves_no_forecast(spark):
    rows = [(y, m, "A", "x", 5) for y, m in months(2022, 2024) if m != 4]
    assert all(tuple(r)[2:] == (None, None, None) for r in trends.forecast_by_cause(spark.createDataFrame(rows, FEATURES)).collect())


def test_nowcast_by_hand(spark):
    rows = [(2022, 2022, 80), (2022, 2023, 15), (2022, 2024, 5), (2023, 2023, 60), (2023, 2024, 30), (2024, 2024, 70), (2024, 2023, 9), (2010, 2015, 9), (None, 2020, 9)]
    got = {r["anio"]: r for r in trends.nowcast_deaths(spark.createDataFrame(rows, "year int, anio int, n long"), 2022, 2024).collect()}
    assert tuple(got[2022]) == (2022, 100, 100.0, 0.0, 1.0)
    second, first = 100 / 95, (95 + 90) / (80 + 60)
    assert got[2023]["expected"] == pytest.approx(90 * second) and got[2024]["expected"] == pytest.approx(70 * first * second)
    assert got[2024]["completeness"] == pytest.approx(1 / first / second)
    empty = {r["anio"]: tuple(r)[1:] for r in trends.nowcast_deaths(spark.createDataFrame([], "year int, anio int, n long"), 2023, 2024).collect()}
    assert empty == {2023: (0, 0.0, 0.0, None), 2024: (0, None, None, None)}
