"""Airport operations by day: the busiest hour, and days whose flights seem to be missing.

Both judge counts, never single rows, and deal them so that no task holds all of a hub.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.time import MICROS_PER_HOUR, epoch_micros, utc_date
from tarmac.operators.core import count_by
from tarmac.sources.tables import read_flights


def movements(flights: DataFrame) -> DataFrame:
    """``airport, at, n, arrivals``: how many departures and arrivals an airport has at an instant.

    Rows that agree on flight, direction, airport and time are one movement.
    """
    ends = [("departure_airport", "actual_departure", 0), ("arrival_airport", "actual_arrival", 1)]
    both = F.array(*[F.struct(F.col(a).alias("airport"), F.col(t).alias("at"), F.lit(k).alias("arrival")) for a, t, k in ends])
    rows = flights.select("flight_id", F.inline(both)).where("airport is not null and at is not null").distinct()
    return rows.groupBy("airport", "at").agg(F.count(F.lit(1)).alias("n"), F.sum("arrival").alias("arrivals"))


def hourly_load(moved: DataFrame) -> DataFrame:
    """Add to :func:`movements` the ``load`` and ``load_arrivals`` of the 60 minutes that begin ``at`` each instant.

    An airport's hours are separate groups, each with the movements of the next hour too,
    as its 60 minutes reach there.  In a group, the load is the running count at the
    end of the 60 minutes less the one at their start.
    """
    at = epoch_micros("at")
    hour = F.floor(at / MICROS_PER_HOUR).cast("long")
    # Ends come before movements of the same instant, which they leave out.
    places = F.array(
        F.struct(hour.alias("hour"), at.alias("place"), F.lit(1).alias("turn"), F.lit(-1).alias("sign"), "n", "arrivals"),
        F.struct(hour.alias("hour"), (at + MICROS_PER_HOUR).alias("place"), F.lit(0).alias("turn"), F.lit(1).alias("sign"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("arrivals")),
        F.struct((hour - 1).alias("hour"), at.alias("place"), F.lit(1).alias("turn"), F.lit(0).alias("sign"), "n", "arrivals"),
    )
    placed = moved.select("airport", "at", F.inline(places))
    so_far = Window.partitionBy("airport", "hour").orderBy("place", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = placed.withColumns({f"{c}_before": F.sum(c).over(so_far) - F.col(c) for c in ("n", "arrivals")}).where("sign != 0")
    return counted.groupBy("airport", "hour", "at").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("sign") * F.col("n_before")).alias("load"),
        F.sum(F.col("sign") * F.col("arrivals_before")).alias("load_arrivals"),
    )


def airport_peak_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airport's busiest 60 minutes of every UTC day, departures and arrivals together."""
    loads = hourly_load(movements(read_flights(spark, tables_dir)))
    peak = F.max(F.struct("load", (-epoch_micros("at")).alias("earliest"), "load_arrivals")).alias("peak")
    days = loads.groupBy(utc_date("at").alias("observation_dt"), "airport").agg(F.sum("n").alias("movements"), peak)
    return days.select(
        "observation_dt",
        "airport",
        "movements",
        F.col("peak.load").alias("peak_movements"),
        F.timestamp_micros(-F.col("peak.earliest")).alias("peak_start"),
        F.col("peak.load_arrivals").alias("peak_arrivals"),
    )


def partial_load_alerts(spark: SparkSession, tables_dir: str, history: int = 28, least_usual: float = 5, share: float = 0.5) -> DataFrame:
    """Airport days with no flights or far fewer than usual, so that partial loads are noticed.

    ``usual`` is the median of the airport's daily counts over the ``history`` days before,
    days without rows counting 0.  A day is listed if ``usual`` is at least ``least_usual``
    and the day's count below ``share`` of it; the first ``history`` days never are.
    """
    timed = read_flights(spark, tables_dir).where("departure_airport is not null and departure_time is not null")
    counts = count_by(timed, [utc_date("departure_time").alias("observation_dt"), "departure_airport"])
    first, last = timed.agg(F.min(utc_date("departure_time")), F.max(utc_date("departure_time"))).first()
    every_day = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("observation_dt")
    empty = counts.select("departure_airport").distinct().select(every_day, "departure_airport", F.lit(0).cast("long").alias("cnt"))
    daily = counts.unionByName(empty).groupBy("observation_dt", "departure_airport").agg(F.sum("cnt").alias("cnt"))
    before = Window.partitionBy("departure_airport").orderBy("observation_dt").rowsBetween(-history, -1)
    judged = daily.withColumns({"usual": F.percentile("cnt", F.lit(0.5)).over(before), "_days": F.count("cnt").over(before)})
    listed = judged.where((F.col("_days") == history) & (F.col("usual") >= least_usual) & (F.col("cnt") < share * F.col("usual")))
    return listed.select("observation_dt", "departure_airport", "cnt", "usual")
