"""Bike-share operators over trips: stock per terminal and travel times per route.

A trip counts once: rows with the same ``trip_id`` are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.relational import running_within


def station_balance(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and the running change in stock per terminal and clock hour.

    A trip without an end terminal or end date only departs. Hours without a departure or an
    arrival have no row.
    """
    once = trips.select("trip_id", "start_terminal", "start_date", "end_terminal",
                        "end_date").dropDuplicates(["trip_id"])
    leaves = F.struct(F.col("start_terminal").alias("terminal"), F.col("start_date").alias("at"),
                      F.lit(1).alias("departures"), F.lit(0).alias("arrivals"))
    comes = F.struct(F.col("end_terminal").alias("terminal"), F.col("end_date").alias("at"),
                     F.lit(0).alias("departures"), F.lit(1).alias("arrivals"))
    returned = F.col("end_terminal").isNotNull() & F.col("end_date").isNotNull()
    ends = once.select(F.inline(F.when(returned, F.array(leaves, comes)).otherwise(F.array(leaves))))
    hour = F.date_trunc("hour", "at").cast("timestamp_ntz")
    hours = ends.groupBy("terminal", hour.alias("hour")).agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
    change = hours.withColumn("change", F.col("arrivals") - F.col("departures"))
    return running_within(change, ["terminal"], [F.col("hour").asc()],
                          {"stock_change": "change"}).drop("change")


def route_times(trips: DataFrame, percents: dict[str, int]) -> DataFrame:
    """Trips per route, and for each named percentage the shortest time that so many keep to.

    A route leads from a start terminal to an end terminal; trips without an end are left out.
    Times are durations that occur on the route. Equal durations are counted before they are
    sorted, and a busy route's durations may span several tasks.
    """
    once = trips.where(F.col("end_terminal").isNotNull()).select(
        "trip_id", "start_terminal", "end_terminal", "duration_sec").dropDuplicates(["trip_id"])
    route = ["start_terminal", "end_terminal"]
    counts = once.groupBy(*route, "duration_sec").agg(F.count(F.lit(1)).alias("n"))
    placed = running_within(counts, route, [F.col("duration_sec").asc()], {"upto": "n"})
    totals = placed.groupBy(F.struct(*route).alias("route")).agg(F.sum("n").alias("total"))
    joined = placed.join(totals, F.struct(*route).eqNullSafe(F.col("route")))
    kept = [F.min(F.when(F.col("upto") * 100 >= F.col("total") * percent, F.col("duration_sec")))
            .alias(name) for name, percent in percents.items()]
    return joined.groupBy(*route).agg(F.sum("n").alias("n"), *kept)
