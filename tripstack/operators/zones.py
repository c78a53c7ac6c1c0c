"""What trips between taxi zones say: usual ride times, records that don't fit, and pickups to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripstack import schema as S
from tripstack.functions.durations import elapsed_seconds
from tripstack.functions.months import file_month

#: Zone ids that stand for an unknown place.
UNKNOWN_ZONES = (264, 265)
#: Measures whose values are judged by other trips between the same zones.
MEASURES = ("base_passenger_fare", "trip_miles", "trip_time")
_PAIR = ["PULocationID", "DOLocationID"]


def between_known_zones(trips: DataFrame) -> DataFrame:
    """The trips whose two zones are known."""
    return trips.where(~F.col("PULocationID").isin(*UNKNOWN_ZONES) & ~F.col("DOLocationID").isin(*UNKNOWN_ZONES))


def misfit_trips(numbered: DataFrame, min_values: int = 20, spreads: float = 10.0) -> DataFrame:
    """Fares, distances and times that stray from those of other trips between the same two zones.

    ``typical_value`` is the median of a pair of zones, and the spread the median distance from it. A value more
    than ``spreads`` times the spread away gives a row, if its pair has ``min_values`` values. Null and NaN values
    are left out. Medians are one row per pair of zones and measure, so they are sent to the trips, which stay put.
    """
    measures = F.array(*(F.struct(F.lit(m).alias("column_name"), F.col(m).cast("double").alias("value")) for m in MEASURES))
    values = between_known_zones(numbered).select(S.TRIP_KEY, *_PAIR, F.inline(measures)).where("value is not null and not isnan(value)")
    key = [*_PAIR, "column_name"]
    typical = values.groupBy(*key).agg(F.median("value").alias("typical_value"), F.count("*").alias("n_values"))
    typical = typical.where(F.col("n_values") >= min_values).checkpoint()
    apart = values.join(F.broadcast(typical), key).withColumn("apart", F.abs(F.col("value") - F.col("typical_value")))
    spread = apart.groupBy(*key).agg(F.median("apart").alias("spread")).checkpoint()
    far = apart.join(F.broadcast(spread), key).where(F.col("apart") > F.col("spread") * spreads + 1e-6)
    return far.select(S.TRIP_KEY, "column_name", "value", "typical_value", "n_values")


def zone_travel_times(trips: DataFrame) -> DataFrame:
    """Usual ride seconds between any two different zones that rides connect.

    Where somebody rode directly it is the median of those rides, else the fastest chain of such medians. Each pass
    joins the chains known so far with themselves, which doubles how many rides a chain may have. There are at most
    as many chains as pairs of zones, whatever the number of trips.
    """
    rides = between_known_zones(trips).where("dropoff_datetime > pickup_datetime")
    seconds = elapsed_seconds("pickup_datetime", "dropoff_datetime")
    direct = (
        rides.groupBy(F.col("PULocationID").alias("from_zone"), F.col("DOLocationID").alias("to_zone"))
        .agg(F.count("*").alias("n_trips"), F.median(seconds).alias("seconds"))
        .where("from_zone <> to_zone")
        .checkpoint()
    )
    chains, before = direct.drop("n_trips"), None
    state = F.bit_xor(F.xxhash64("from_zone", "to_zone", "seconds"))
    while (state_now := tuple(chains.agg(F.count("*"), state).first())) != before:
        before = state_now
        onward = chains.select(F.col("from_zone").alias("to_zone"), F.col("to_zone").alias("end"), F.col("seconds").alias("more"))
        longer = chains.join(onward, "to_zone").where("from_zone <> end")
        longer = longer.select("from_zone", F.col("end").alias("to_zone"), F.col("seconds") + F.col("more"))
        chains = chains.union(longer).groupBy("from_zone", "to_zone").agg(F.min("seconds").alias("seconds")).checkpoint()
    found = chains.join(direct.withColumnRenamed("seconds", "ridden"), ["from_zone", "to_zone"], "left")
    n_trips = F.coalesce("n_trips", F.lit(0)).alias("n_trips")
    return found.select("from_zone", "to_zone", n_trips, F.coalesce("ridden", "seconds").alias("ride_seconds"))


def pickup_forecast(trips: DataFrame, month: str) -> DataFrame:
    """Pickups to expect in every zone and clock hour of a month, from the files of earlier months, beside those counted.

    The forecast is the zone's average for the hour of the day, scaled by how busy all zones together are on that
    day of the week. Days count from the first to the last day of each month with a file. Zones without an earlier
    trip get no rows.
    """
    trips = trips.select(F.col("PULocationID").alias("zone_id"), "pickup_datetime", file_month(S.SOURCE_FILE).alias("month"))
    learned = trips.where(F.col("month") < month)
    first_day = lambda m: F.to_date(F.concat(m, F.lit("-01")))
    days_of = lambda m: F.explode(F.sequence(first_day(m), F.last_day(first_day(m)))).alias("day")
    days = learned.select("month").distinct().select(days_of(F.col("month"))).groupBy(F.weekday("day").alias("weekday")).agg(F.count("*").alias("days"))

    by_hour = learned.groupBy("zone_id", F.hour("pickup_datetime").alias("hour")).agg(F.count("*").alias("pickups"))
    by_day = learned.groupBy(F.weekday("pickup_datetime").alias("weekday")).agg(F.count("*").alias("pickups"))
    all_days = Window.partitionBy()
    busy = days.join(by_day, "weekday", "left").select(
        "weekday",
        F.sum("days").over(all_days).alias("all_days"),
        F.try_divide(F.coalesce("pickups", F.lit(0)) / F.col("days"), F.sum("pickups").over(all_days) / F.sum("days").over(all_days)).alias("factor"),
    )
    hours = trips.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    calendar = trips.sparkSession.range(1).select(days_of(F.lit(month))).crossJoin(hours)
    calendar = calendar.withColumn("weekday", F.weekday("day")).join(F.broadcast(busy), "weekday", "left")
    start = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    slots = learned.select("zone_id").distinct().crossJoin(F.broadcast(calendar.withColumn("hour_start", start)))

    counted = trips.groupBy("zone_id", F.date_trunc("hour", "pickup_datetime").cast("timestamp_ntz").alias("hour_start")).agg(F.count("*").alias("n_pickups"))
    expected = F.coalesce(F.col("pickups") / F.col("all_days") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    return slots.join(by_hour, ["zone_id", "hour"], "left").join(counted, ["zone_id", "hour_start"], "left").select(
        "zone_id", "hour_start", F.coalesce("n_pickups", F.lit(0)).alias("n_pickups"), expected.alias("forecast")
    )
