"""Reports on how trips use the city and the fleets: by zone and hour, by licensee, and at their peak."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripstack.functions.durations import elapsed_seconds

RIDER_AMOUNTS = [
    "base_passenger_fare", "tolls", "bcf", "sales_tax", "congestion_surcharge", "airport_fee", "tips", "cbd_congestion_fee",
]
LICENSEE = "hvfhs_license_num"


def hour_start(time: str) -> Column:
    """Start of the clock hour of a zone-less timestamp, whatever the session's time zone."""
    into = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(time), F.extract(F.lit("SECOND"), F.col(time)))
    return F.col(time) - into


def zone_hour_balance(trips: DataFrame) -> DataFrame:
    """Per taxi zone and clock hour: pickups, dropoffs and the median wait of those picked up, in seconds."""
    wait = elapsed_seconds("request_datetime", "pickup_datetime")
    pickups = trips.groupBy(F.col("PULocationID").alias("zone_id"), hour_start("pickup_datetime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_pickups"), F.median(wait).alias("median_wait_seconds")
    )
    dropoffs = trips.groupBy(F.col("DOLocationID").alias("zone_id"), hour_start("dropoff_datetime").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_dropoffs")
    )
    return pickups.join(dropoffs, ["zone_id", "hour_start"], "full_outer").select(
        "zone_id",
        "hour_start",
        F.coalesce("n_pickups", F.lit(0)).alias("n_pickups"),
        F.coalesce("n_dropoffs", F.lit(0)).alias("n_dropoffs"),
        "median_wait_seconds",
    )


def licensee_month_report(trips: DataFrame) -> DataFrame:
    """Per licensee and month of pickup: trips, hours, money, pay per hour, and special requests met.

    Missing amounts count as 0; pay per hour only takes trips that have both a pay and a time.
    """
    amount = lambda name: F.coalesce(F.nanvl(F.col(name), F.lit(0.0)), F.lit(0.0))
    paid = F.col("driver_pay").isNotNull() & ~F.isnan("driver_pay") & F.col("trip_time").isNotNull()
    hours = F.col("trip_time") / 3600
    asked = lambda name: F.col(name) == "Y"
    return trips.groupBy(LICENSEE, F.date_format("pickup_datetime", "yyyy-MM").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(F.coalesce(hours, F.lit(0.0))).alias("trip_hours"),
        F.sum(sum((amount(name) for name in RIDER_AMOUNTS[1:]), amount(RIDER_AMOUNTS[0]))).alias("rider_total"),
        F.sum(amount("driver_pay")).alias("driver_pay_total"),
        F.try_divide(F.sum(F.when(paid, F.col("driver_pay"))), F.sum(F.when(paid, hours))).alias("driver_pay_per_hour"),
        F.count_if(asked("wav_request_flag")).alias("wav_requests"),
        F.count_if(asked("wav_request_flag") & asked("wav_match_flag")).alias("wav_matched"),
        F.count_if(asked("shared_request_flag")).alias("shared_requests"),
        F.count_if(asked("shared_request_flag") & asked("shared_match_flag")).alias("shared_matched"),
    )


def peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per licensee and clock hour: the most trips under way at once, and when that was first so.

    Starts and ends are summed per instant, and the trips carried into an hour come from a running sum
    over hours, so each window only sorts the instants of one licensee's hour.
    """
    valid = trips.where("dropoff_datetime > pickup_datetime").select(LICENSEE, "pickup_datetime", "dropoff_datetime")
    last = F.col("dropoff_datetime") - F.expr("interval 1 microsecond")
    hours = F.sequence(hour_start("pickup_datetime"), last, F.expr("interval 1 hour"))
    # an hour that a trip spans gets an instant at its start, even if nothing starts or ends then
    instants = F.concat(
        F.array(
            F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
            F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")),
        ),
        F.transform(hours, lambda h: F.struct(h.alias("at"), F.lit(0).alias("change"))),
    )
    changes = valid.select(LICENSEE, F.inline(instants)).groupBy(LICENSEE, "at").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("hour_start", hour_start("at"))
    before = Window.partitionBy(LICENSEE).orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy(LICENSEE, "hour_start").agg(F.sum("change").alias("net"))
    carried = carried.select(LICENSEE, "hour_start", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("carried"))
    so_far = F.sum("change").over(Window.partitionBy(LICENSEE, "hour_start").orderBy("at"))
    counts = changes.withColumn("so_far", so_far).groupBy(LICENSEE, "hour_start")
    peaks = counts.agg(F.max("so_far").alias("most"), F.min_by("at", F.struct(-F.col("so_far"), "at")).alias("peak_at"))
    return peaks.join(carried, [LICENSEE, "hour_start"]).select(
        LICENSEE, "hour_start", (F.col("most") + F.col("carried")).alias("peak_trips"), "peak_at"
    ).where("peak_trips > 0")
