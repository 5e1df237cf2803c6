"""Yearly forecasts per cause with uncertainty bands, and lasting jumps in monthly deaths."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalis.plans.models import FORECAST_TRAIN_FROM, FORECAST_YEARS, predict, seasonal_fit
from vitalis.sources.files import materialise

ALL_CAUSES = "Todas"
BAND = (0.05, 0.95)
DRAWS = 200_000  # possible years per series; the share beyond a limit is then off by about 0.05 percentage points
BAND_COLUMNS = "causa_capitulo string, anio int, defunciones_pred double, lim_inf double, lim_sup double"

FIRST_YEAR, LAST_YEAR = 2015, 2024
#: A jump is looked for from the second year on and until a year before the end.
JUMPS = range(12, 12 * (LAST_YEAR - FIRST_YEAR) + 1)
NO_SPREAD = 1e-6
BREAK_COLUMNS = "departamento string, causa_capitulo string, break_month date, level_change double, share_explained double"


def forecast_by_cause(features: DataFrame, train_from: int = FORECAST_TRAIN_FROM, years: tuple[int, ...] = FORECAST_YEARS) -> DataFrame:
    """Yearly deaths per cause chapter and in total from each series' seasonal trend, with the middle 90% of possible years.

    A possible year adds one training residual of the series, drawn at random, to each of its twelve predictions. Draws are seeded by the
    name of the series, so repeated runs agree. Without a prediction for every month there is none for the year.
    """
    per = features.groupBy("causa_capitulo", "anio", "mes").agg(F.sum("defunciones").alias("y"))
    per = materialise(per.unionByName(features.groupBy("anio", "mes").agg(F.sum("defunciones").alias("y")).withColumn("causa_capitulo", F.lit(ALL_CAUSES))))
    calendar = [(r["anio"], r["mes"]) for r in per.filter((F.col("causa_capitulo") == ALL_CAUSES) & (F.col("anio") >= train_from)).collect()]
    months = lambda pairs: F.explode(F.array(*[F.struct(F.lit(y).alias("anio"), F.lit(m).alias("mes")) for y, m in pairs]).cast("array<struct<anio:int,mes:int>>"))
    names = per.select("causa_capitulo").distinct()
    grid = names.select("causa_capitulo", months(sorted(calendar)).alias("m")).select("causa_capitulo", "m.*")
    series = materialise(grid.join(per, ["causa_capitulo", "anio", "mes"], "left").fillna(0, ["y"]))
    key = ("causa_capitulo",)
    fit = materialise(seasonal_fit(series, F.lit(True), key))
    future = names.select("causa_capitulo", months([(y, m) for y in years for m in range(1, 13)]).alias("m")).select("causa_capitulo", "m.*")
    expected = predict(future, fit, keys=key).groupBy("causa_capitulo", "anio").agg(F.when(F.count("pred") == 12, F.sum("pred")).alias("defunciones_pred"))

    def spread(rows: pd.DataFrame) -> pd.DataFrame:
        name, rest = rows["causa_capitulo"].iloc[0], rows.sort_values(["anio", "mes"])["rest"].to_numpy(float)
        sums = np.random.default_rng(crc32(name.encode())).choice(rest, (DRAWS, 12)).sum(axis=1)
        low, high = np.quantile(sums, BAND, method="inverted_cdf")
        return pd.DataFrame({"causa_capitulo": [name], "low": [low], "high": [high]})

    rest = predict(series, fit, keys=key).select("causa_capitulo", "anio", "mes", (F.col("y") - F.col("pred")).alias("rest")).dropna(subset=["rest"])
    bands = rest.groupBy("causa_capitulo").applyInPandas(spread, "causa_capitulo string, low double, high double")
    exact = lambda c, name: F.round(c, 9).alias(name)  # sums in another order differ in later digits
    total = F.col("defunciones_pred")
    limits = exact(total + F.col("low"), "lim_inf"), exact(total + F.col("high"), "lim_sup")
    return expected.join(bands, "causa_capitulo", "left").select("causa_capitulo", "anio", exact(total, "defunciones_pred"), *limits)


def _without_season_and_trend() -> np.ndarray:
    """Projects a series of months onto what a level per calendar month and a straight line can't explain."""
    n = 12 * (LAST_YEAR - FIRST_YEAR + 1)
    known = np.column_stack([np.tile(np.eye(12), (n // 12, 1)), np.linspace(-1, 1, n)])
    basis = np.linalg.qr(known)[0]
    return np.eye(n) - basis @ basis.T


def structural_breaks(features: DataFrame) -> DataFrame:
    """The month in which each department's deaths of each cause chapter jumped to a lasting new level, from 2015 to 2024.

    For each possible month a constant from then on is added to the seasonal trend; the one that leaves the least squared residuals is
    taken, the earliest of nearly equal ones. Series that the seasonal trend explains fully have no break.
    """
    place = (F.col("anio") - FIRST_YEAR) * 12 + F.col("mes") - 1
    own = features.filter(F.col("anio").between(FIRST_YEAR, LAST_YEAR)).groupBy("departamento", "causa_capitulo", place.alias("place")).agg(F.sum("defunciones").alias("y"))
    series = own.groupBy("departamento", "causa_capitulo").agg(F.collect_list(F.struct("place", "y")).alias("months"))  # at most 120
    out = features.sparkSession.createDataFrame([], BREAK_COLUMNS).toArrow().schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = _without_season_and_trend()
        steps = rest @ (np.arange(len(rest))[:, None] >= np.array(JUMPS)[None, :]).astype(float)
        size = (steps**2).sum(axis=0)
        for batch in batches:
            y = np.zeros((len(batch), len(rest)))
            for k, months in enumerate(batch.column("months").to_pylist()):
                for m in months:
                    y[k, m["place"]] = m["y"]
            y = y @ rest
            total, fitted = (y**2).sum(axis=1), y @ steps
            left = total[:, None] - fitted**2 / size
            best = (left <= left.min(axis=1, keepdims=True) + total[:, None] / 1e9).argmax(axis=1)
            rows = np.arange(len(batch))
            change, share = (fitted / size)[rows, best], np.clip((fitted**2 / size)[rows, best] / np.maximum(total, NO_SPREAD), 0, 1)
            found = total >= NO_SPREAD
            month = [date(FIRST_YEAR + JUMPS[b] // 12, JUMPS[b] % 12 + 1, 1) if f else None for b, f in zip(best, found)]
            columns = [pa.array(month, pa.date32()), pa.array(change, mask=~found), pa.array(share, mask=~found)]
            yield pa.RecordBatch.from_arrays([batch.column("departamento"), batch.column("causa_capitulo"), *columns], schema=out)

    return series.mapInArrow(run, BREAK_COLUMNS)


def nowcast_deaths(raw_counts: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Deaths of each year still to be registered, from how earlier years grew file by file.

    `raw_counts` has deaths `n` per year of death `year` and file year `anio`. The growth from one file year to the next is taken
    over all years of death for which both are known.
    """
    lag = F.col("anio") - F.col("year")
    counts = raw_counts.filter(F.col("year").between(first, last) & F.col("anio").between(F.col("year"), F.lit(last))).groupBy("year", lag.alias("k")).agg(F.sum("n").alias("n"))
    own = counts.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    grid = own.select("year", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("year"))).alias("k")).join(counts, ["year", "k"], "left")
    so_far = Window.partitionBy("year").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    known = grid.select("year", "k", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("c"))
    known = known.withColumn("next", F.lead("c").over(Window.partitionBy("year").orderBy("k")))
    growth = known.filter("next IS NOT NULL").groupBy("k").agg(F.try_divide(F.sum("next"), F.sum("c")).alias("g"))
    steps = {r["k"]: r["g"] for r in growth.collect()}  # one number a year
    factors, factor = [], 1.0
    for k in range(last - first, -1, -1):  # from the oldest year, which is complete
        factor = factor if k == last - first else None if factor is None or steps.get(k) is None else factor * steps[k]
        factors.append((last - k, factor))
    done = known.filter(F.col("k") == last - F.col("year")).select(F.col("year").alias("anio"), F.col("c").alias("registered"))
    out = done.join(F.broadcast(done.sparkSession.createDataFrame(factors, "anio int, factor double")), "anio")
    expected = F.col("registered") * F.col("factor")
    return out.select("anio", "registered", expected.alias("expected"), (expected - F.col("registered")).alias("pending"), F.try_divide("registered", expected).alias("completeness"))
