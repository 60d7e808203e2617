"""Calls of passenger-count trips: riders between stops, corrected counts and running times.

A call is one stop of one trip: its records are added up, and calls follow each
other by ``stop_sequence``.  Everything here is windows over a trip's calls, so
the one shuffle that brings a trip together serves all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitprep.functions.dates import strip_space
from transitprep.operators.ridership import TRIP


def trip_calls(clean: DataFrame) -> DataFrame:
    """One row per call of clean ridership, with its order ``call`` (from 1) and the trip's least ``route_id``.

    ``ons`` and ``offs`` are sums in which missing and negative counts are 0.
    Stops are compared without white space around them; no stop is a stop too.
    """
    count = lambda c: F.sum(F.greatest(F.coalesce(c, F.lit(0)), F.lit(0))).cast("long").alias(c)
    calls = (clean.groupBy(*TRIP, "stop_sequence", strip_space("stop_id").alias("stop"))
             .agg(count("ons"), count("offs"), F.min("route_id").alias("route_id"),
                  F.min("arrival_time").alias("arrival"), F.max("departure_time").alias("departure")))
    trip = Window.partitionBy(*TRIP)
    order = trip.orderBy("stop_sequence", F.col("stop").asc_nulls_last())
    return calls.withColumns({"route_id": F.min("route_id").over(trip), "call": F.row_number().over(order)})


def stop_flows(calls: DataFrame) -> DataFrame:
    """Riders between each pair of stops of a route, and the trips they took.

    At each call riders alight before others board.  Those who alight, at most
    all on board, are drawn from the earlier calls in proportion to how many of
    each call's riders are still on board.

    The number left on board after alighting is a running sum that never falls
    below zero, which equals the sum less its lowest value so far.  A call's
    riders then shrink by the same factor at each later call, so their share at
    any call is a quotient of two running products, kept as sums of logarithms.
    When everyone alights the products start anew.
    """
    so_far = Window.partitionBy(*TRIP).orderBy("call")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    summed = F.coalesce(F.sum("ons").over(before), F.lit(0)) - F.sum("offs").over(so_far)
    loads = (calls.withColumn("summed", summed)
             .withColumn("stayed", F.col("summed") - F.least(F.lit(0), F.min("summed").over(so_far)))
             .withColumn("aboard", F.coalesce(F.lag(F.col("stayed") + F.col("ons")).over(so_far), F.lit(0))))
    stays = F.when(F.col("stayed") > 0, F.ln(F.col("stayed") / F.col("aboard"))).otherwise(0.0)
    shares = (loads.withColumns({"emptied": F.sum((F.col("stayed") == 0).cast("int")).over(so_far), "log_share": F.sum(stays).over(so_far)})
              .withColumns({"emptied_before": F.coalesce(F.lag("emptied").over(so_far), F.lit(0)),
                            "log_share_before": F.coalesce(F.lag("log_share").over(so_far), F.lit(0.0))}))
    boarded = shares.where("ons > 0").select(*[F.col(c).alias(f"from_{c}") for c in (*TRIP, "call", "stop", "ons", "emptied", "log_share")])
    alighted = shares.where("aboard > stayed").select(*TRIP, "route_id", "call", F.col("stop").alias("destination"), "emptied_before", "log_share_before",
                                                      (1 - F.col("stayed") / F.col("aboard")).alias("leaving"))
    same_trip = [F.col(f"from_{c}") == F.col(c) for c in TRIP]
    met = boarded.join(alighted, [*same_trip, F.col("from_call") < F.col("call"), F.col("from_emptied") >= F.col("emptied_before")])
    riders = F.col("from_ons") * F.exp(F.col("log_share_before") - F.col("from_log_share")) * F.col("leaving")
    # A trip that calls at a stop twice still counts once.
    per_trip = (met.groupBy(*TRIP, "route_id", F.col("from_stop").alias("origin"), "destination").agg(F.sum(riders).alias("riders")))
    return (per_trip.groupBy("agency", "route_id", "origin", "destination")
            .agg(F.sum("riders").alias("riders"), F.count("*").alias("trips")).where("riders > 0"))


def balanced_counts(calls: DataFrame) -> DataFrame:
    """Boardings and alightings corrected as little as possible, so that a trip starts and ends empty and never has fewer than no riders.

    Follow the number on board along the trip as counted.  A correction lifts or
    lowers it from one call on, and costs as much as it moves it.  It has to lift
    the lowest point to zero and bring the end to zero, and costs least if it
    first only rises and then only falls: up to the largest shortage so far, and
    down to the largest shortage still to come.  ``trip_change`` is that cost.
    """
    trip = Window.partitionBy(*TRIP)
    so_far = trip.orderBy("call").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_come = trip.orderBy("call").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    order = trip.orderBy("call")
    # Shortages are the numbers on board as counted, with the sign turned: after alighting at a call, and at the trip's end.
    short = calls.withColumn("short", F.sum(F.col("offs") - F.col("ons")).over(so_far) + F.col("ons"))
    bounds = (short.withColumns({"short_at_end": F.sum(F.col("offs") - F.col("ons")).over(trip), "risen": F.greatest(F.lit(0), F.max("short").over(so_far)),
                                 "fallen": F.max("short").over(to_come)})
              .withColumn("fallen", F.greatest("fallen", "short_at_end")))
    lift_alighting = F.least("risen", "fallen")
    lift_boarding = F.least("risen", F.coalesce(F.lead("fallen").over(order), F.col("short_at_end")))
    lifted = bounds.withColumns({"at_alighting": lift_alighting, "at_boarding": lift_boarding})
    before = F.coalesce(F.lag("at_boarding").over(order), F.lit(0))
    fixed = (lifted.withColumns({"new_ons": F.col("ons") + F.col("at_boarding") - F.col("at_alighting"),
                                 "new_offs": F.col("offs") + before - F.col("at_alighting"),
                                 "riders": F.col("ons") - F.col("short") + F.col("at_boarding")})
             .withColumn("trip_change", F.sum(F.abs(F.col("new_ons") - F.col("ons")) + F.abs(F.col("new_offs") - F.col("offs"))).over(trip)))
    return fixed.select(*TRIP, "stop_sequence", "stop", "ons", "offs", "new_ons", "new_offs", "riders", "trip_change")


def running_times(calls: DataFrame) -> DataFrame:
    """Median and 90th percentile of the seconds from each call's departure to the next call's arrival, by route, stops and hour.

    Calls without the time needed, or with an arrival before the departure, give no run; no call is passed over.
    """
    order = Window.partitionBy(*TRIP).orderBy("call")
    runs = calls.withColumns({"destination": F.lead("stop").over(order), "reached": F.lead("arrival").over(order)}).where("reached >= departure")
    seconds = F.timestamp_diff("MICROSECOND", F.col("departure"), F.col("reached")) / 1e6
    return (runs.groupBy("agency", "route_id", F.col("stop").alias("origin"), "destination", F.hour("departure").alias("hour"))
            .agg(F.count("*").alias("runs"), F.percentile(seconds, [0.5, 0.9]).alias("p"))
            .select("agency", "route_id", "origin", "destination", "hour", "runs", F.col("p")[0].alias("median_s"), F.col("p")[1].alias("p90_s")))
