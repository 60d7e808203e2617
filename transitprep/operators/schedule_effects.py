"""How far each new timetable changed the ridership of each route.

Ridership also moves with the weekday, the season and the weather.  Their share is
estimated from days under one and the same timetable, where no change of schedule
can be mistaken for it, as a least-squares fit per agency on boardings relative to
each route's mean.  What is left of the difference between two timetables of a
route is the effect of the change.

Days are summed up once per route and timetable; the fit works on these sums, so
its size depends on the number of timetables, not on the ridership.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EFFECTS = ("agency string, route_id int, old_file string, new_file string, changed_on date, days_before long, days_after long, "
           "effect double, relative_effect double, std_error double")
# Keeps the fit steady where history is too short to tell season from chance, as a share of each regressor's spread.
RIDGE = 1e-3


def _regressors() -> list[Column]:
    """Weekday, two waves a year, temperature and share of wet reports."""
    day, angle = F.weekday("transit_date"), F.dayofyear("transit_date") * (2 * np.pi / 365.25)
    season = [wave(angle * times) for times in (1, 2) for wave in (F.sin, F.cos)]
    return [*((day == d).cast("double") for d in range(6)), *season, F.col("temp"), F.col("wet")]


def _change_effects(sums: pd.DataFrame) -> pd.DataFrame:
    """The effects of one agency's changes from the sums of its routes and timetables."""
    sums = sums.sort_values(["route_id", "first_day", "gtfs_file"], ignore_index=True)
    n, total = sums["days"].to_numpy(float), np.array(sums["totals"].tolist())
    size = total.shape[1]
    products = np.array(sums["products"].tolist()).reshape(-1, size, size)
    by_route = sums.assign(boardings=total[:, -1]).groupby("route_id")[["boardings", "days"]].transform("sum")
    mean = (by_route["boardings"] / by_route["days"]).to_numpy()
    # The last variable, boardings, counts in parts of the route's mean; routes without riders stay at zero.
    unit = np.ones((len(n), size))
    unit[:, -1] = 1 / np.where(mean > 0, mean, 1)
    total = total * unit
    spread = products * unit[:, :, None] * unit[:, None, :] - total[:, :, None] * total[:, None, :] / n[:, None, None]
    pooled = spread.sum(0)
    inner = pooled[:-1, :-1]
    weights = np.linalg.lstsq(inner + np.diag(RIDGE * np.diag(inner)), pooled[:-1, -1], rcond=1e-9)[0]
    rest = np.append(-weights, 1)
    level = total @ rest / n
    variance = np.where(n > 1, np.maximum(np.einsum("i,gij,j->g", rest, spread, rest), 0) / np.maximum(n - 1, 1) / n, np.nan)
    new = np.flatnonzero(sums["route_id"].to_numpy()[1:] == sums["route_id"].to_numpy()[:-1]) + 1
    old, relative = new - 1, level[new] - level[new - 1]
    pick = lambda column, rows: sums[column].to_numpy()[rows]
    return pd.DataFrame({
        "agency": pick("agency", new), "route_id": pick("route_id", new), "old_file": pick("gtfs_file", old), "new_file": pick("gtfs_file", new),
        "changed_on": pick("first_day", new), "days_before": pick("days", old), "days_after": pick("days", new),
        "effect": relative * mean[new], "relative_effect": relative, "std_error": np.sqrt(variance[old] + variance[new]) * mean[new]})


def change_effects(days: DataFrame, weather: DataFrame) -> DataFrame:
    """Effects in boardings a day, also relative to the route's mean, with their standard error.

    ``days`` has (agency, route_id, transit_date, boardings, gtfs_file), one row for
    each route and day; days without a timetable are passed over.  ``weather`` has
    (agency, transit_date, temp, wet); days without it count as average.  The error is
    NULL where one of the two timetables has a single recorded day.
    """
    usual = weather.groupBy("agency").agg(F.avg("temp").alias("_temp"), F.avg("wet").alias("_wet"))
    known = (days.where("gtfs_file IS NOT NULL").join(weather, ["agency", "transit_date"], "left").join(usual, "agency", "left")
             .withColumn("temp", F.coalesce("temp", "_temp", F.lit(0.0))).withColumn("wet", F.coalesce("wet", "_wet", F.lit(0.0))))
    values = [*_regressors(), F.col("boardings").cast("double")]
    names = [f"v{i}" for i in range(len(values))]
    rows = known.select("agency", "route_id", "gtfs_file", "transit_date", *[v.alias(c) for v, c in zip(values, names)])
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = rows.groupBy("agency", "route_id", "gtfs_file").agg(
        F.min("transit_date").alias("first_day"), F.count(F.lit(1)).alias("days"),
        *[F.sum(c).alias(c) for c in names], *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs])
    product = lambda a, b: F.col(f"{a}_{b}" if (a, b) in pairs else f"{b}_{a}")
    packed = sums.select("agency", "route_id", "gtfs_file", "first_day", "days", F.array(*names).alias("totals"),
                         F.array(*[product(a, b) for a in names for b in names]).alias("products"))
    return packed.groupBy("agency").applyInPandas(_change_effects, EFFECTS)
