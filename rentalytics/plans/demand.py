"""How many vehicles pickup sites have out at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalytics.operators.relational import live
from rentalytics.operators.sequence import running
from rentalytics.plans.history import holding_bookings
from rentalytics.sources.tables import Tables


def _levels(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``level``, the sum of all changes of a key up to each ``moment``, with one row per moment that changes it."""
    moments = changes.groupBy(*keys, "moment").agg(F.sum("change").alias("change")).filter(F.col("change") != 0)
    return running(moments, keys, ["moment"], "change", "level")


def peak_vehicles_out(t: Tables) -> DataFrame:
    """The greatest number of vehicles each pickup site had out at once, and when it first had.

    Every booking adds one to its vehicle when it starts and takes one away when
    it ends.  A vehicle leaves its site when its sum rises from zero, and is back
    when it falls to zero, however many bookings overlap in between.  Sums of
    those moves per site give the vehicles out at every moment.
    """
    moves = F.explode(F.array(*[F.struct(F.col(column).alias("moment"), F.lit(change).cast("long").alias("change"))
                                for column, change in (("reservation_start_time", 1), ("reservation_end_time", -1))]))
    held = (live(t.rental_vehicles).filter(F.col("pickup_station_id").isNotNull())
            .select("reservation_id", "vehicle_id", "pickup_station_id")
            .join(holding_bookings(t.reservations), "reservation_id")
            .select("pickup_station_id", "vehicle_id", moves.alias("move")).select("pickup_station_id", "vehicle_id", "move.*"))
    vehicle = _levels(held, ["pickup_station_id", "vehicle_id"])
    left = (F.col("level") > 0).cast("long") - (F.col("level") - F.col("change") > 0).cast("long")
    out = _levels(vehicle.select("pickup_station_id", "moment", left.alias("change")), ["pickup_station_id"])
    highest = F.min(F.struct((-F.col("level")).alias("_below"), "moment")).alias("peak")
    peaks = (out.groupBy("pickup_station_id").agg(highest)
             .select("pickup_station_id", (-F.col("peak._below")).alias("level"), "peak.moment"))
    later = out.select("pickup_station_id", F.col("moment").alias("_later"))
    return (peaks.join(later, "pickup_station_id").filter(F.col("_later") > F.col("moment"))
            .groupBy("pickup_station_id", F.col("level").alias("peak_vehicles"), F.col("moment").alias("peak_from"))
            .agg(F.min("_later").alias("peak_to")))
