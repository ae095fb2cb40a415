"""Resolve double bookings: which bookings keep their vehicle, and where the others can go.

Of the bookings of a vehicle, in order of their start, each is kept unless it
overlaps one kept before.  So the kept ones form a chain: the first booking, then
always the next one that starts after the last kept one ended.  Chains are
followed in doubling steps, for all vehicles at once.

The others look for a gap between the bookings of a vehicle of the same model and
dealer group.  Of all gaps that begin before a booking, the one that ends last
decides: if even that is too short, no vehicle is free.  Otherwise the booking
asks for a gap, and each gap takes one booking a round.  Bookings spread over
the vehicles of their group by chance, so that few ask for the same gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalytics.operators.relational import live
from rentalytics.operators.sequence import next_in_key, running
from rentalytics.plans.analytics import current_assignments
from rentalytics.session import checkpoint_dir
from rentalytics.sources.tables import Tables

BOOKING = ["vehicle_id", "reservation_id"]
#: Before and after all bookings.
EVER = 1 << 62


def _micros(moment: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(moment))


def kept_bookings(held: DataFrame) -> DataFrame:
    """Bookings of ``held`` (vehicle, booking, ``s``, ``e``) that keep their vehicle."""
    # In order of falling time, the last start seen is the next one after an end.
    line = F.explode(F.array(
        F.struct((-F.col("e")).alias("at"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("start_of")),
        F.struct((-F.col("s")).alias("at"), F.lit(1).alias("kind"), F.col("reservation_id").alias("start_of"))))
    lined = held.select(*BOOKING, line.alias("p")).select(*BOOKING, "p.*", (-F.col("reservation_id")).alias("falling"))
    jumps = (running(lined, ["vehicle_id"], ["at", "kind", "falling"], "start_of", "next", "last")
             .filter("kind = 0 and next is not null").select(*BOOKING, "next").checkpoint())
    kept = (held.groupBy("vehicle_id").agg(F.min(F.struct("s", "reservation_id")).alias("first"))
            .select("vehicle_id", F.col("first.reservation_id").alias("reservation_id")).checkpoint())
    count, before = kept.count(), 0
    while count > before:
        reached = kept.join(jumps, BOOKING).select("vehicle_id", F.col("next").alias("reservation_id"))
        kept = kept.unionByName(reached).distinct().checkpoint()
        then = jumps.select("vehicle_id", F.col("reservation_id").alias("next"), F.col("next").alias("after"))
        jumps = jumps.join(then, ["vehicle_id", "next"]).select(*BOOKING, F.col("after").alias("next")).checkpoint()
        count, before = kept.count(), count
    return kept


def free_gaps(vehicles: DataFrame, held: DataFrame) -> DataFrame:
    """Stretches between the bookings of each vehicle, which must not overlap; ends do not belong to them."""
    taken = vehicles.join(held, "vehicle_id").select("vehicle_id", "s", "e")
    # A booking that ended before all others stands for the time before the first.
    ends = taken.unionByName(vehicles.select("vehicle_id", F.lit(-EVER).alias("s"), F.lit(-EVER).alias("e")))
    return (next_in_key(ends, "vehicle_id", ["s"], "s", "until")
            .select("vehicle_id", F.col("e").alias("since"), F.coalesce("until", F.lit(EVER)).alias("until")))


def assign(moves: DataFrame, pools: DataFrame, gaps: DataFrame) -> DataFrame:
    """(booking, ``new_vehicle_id``) for every move that finds a vehicle of one of its old vehicle's ``pools``."""
    done, left, turn = None, moves.count(), 0
    pool = ["model_id", "group_id"]
    while left:
        turn += 1
        asking = moves.join(pools, "vehicle_id")
        busy = asking.groupBy(*pool).agg(F.count(F.lit(1)).alias("n"))

        def dealt(rows: DataFrame, ticket: Column) -> DataFrame:
            """Each row once for its whole pool (``lot`` -1) and once for one of as many lots as there are moves."""
            lot = F.pmod(F.xxhash64(ticket, F.lit(turn)), F.col("n"))
            return rows.join(busy, pool).withColumn("lot", F.explode(F.array(F.lit(-1).cast("long"), lot))).drop("n")

        offered = dealt(gaps.join(pools, "vehicle_id"), F.col("vehicle_id")).select(
            *pool, "lot", F.col("since").alias("at"), F.lit(1).alias("kind"),
            F.struct("until", F.col("vehicle_id").alias("vehicle"), "since").alias("gap"), F.lit(None).cast(
                "struct<vehicle_id:bigint,reservation_id:bigint,s:bigint,e:bigint>").alias("move"))
        wanted = dealt(asking, F.hash(*BOOKING)).select(
            *pool, "lot", F.col("s").alias("at"), F.lit(0).alias("kind"),
            F.lit(None).cast("struct<until:bigint,vehicle:bigint,since:bigint>").alias("gap"),
            F.struct(*BOOKING, "s", "e").alias("move"))
        found = (running(offered.unionByName(wanted), [*pool, "lot"], ["at", "kind"], "gap", "best", "max")
                 .filter((F.col("kind") == 0) & (F.col("best.until") > F.col("move.e")))
                 .groupBy("move").agg(F.max_by("best", F.col("lot") >= 0).alias("gap")))
        # A move that nothing fits now will not fit later either, as gaps only shrink.
        chosen = (found.groupBy("gap").agg(F.min(F.struct("move.s", "move")).alias("first"))
                  .select("gap", "first.move").checkpoint())
        accepted = chosen.select("move.vehicle_id", "move.reservation_id", F.col("gap.vehicle").alias("new_vehicle_id"))
        done = accepted if done is None else done.unionByName(accepted)
        moves = found.select("move.*").join(accepted, BOOKING, "left_anti").checkpoint()
        split = F.explode(F.array(F.struct(F.col("gap.since").alias("since"), F.col("move.s").alias("until")),
                                  F.struct(F.col("move.e").alias("since"), F.col("gap.until").alias("until"))))
        pieces = chosen.select(F.col("gap.vehicle").alias("vehicle_id"), split.alias("g")).select("vehicle_id", "g.*")
        used = chosen.select(F.col("gap.vehicle").alias("vehicle_id"), "gap.since", "gap.until")
        gaps = gaps.join(used, ["vehicle_id", "since", "until"], "left_anti").unionByName(pieces).checkpoint()
        left = moves.count()
    return done


def double_booking_reassignment(t: Tables) -> DataFrame:
    """One row per booking and vehicle that must move, with a free vehicle of the same model and dealer group.

    ``new_vehicle_id`` is null if every such vehicle is taken for part of the time.
    """
    checkpoint_dir(t.spark)
    held = (current_assignments(t).withColumn("s", _micros("reservation_start_time"))
            .withColumn("e", _micros("reservation_end_time")).checkpoint())
    # Where any two bookings of a vehicle overlap, two that follow each other do.
    crowded = (next_in_key(held.select(*BOOKING, "s", "e"), "vehicle_id", ["s", "reservation_id"], "s", "then")
               .filter(F.col("then") <= F.col("e")).select("vehicle_id").distinct())
    among = held.join(crowded, "vehicle_id", "left_semi")
    moves = among.join(kept_bookings(among), BOOKING, "left_anti").checkpoint()
    fleet = (live(t.vehicles).filter(F.col("group_id").isNotNull() & F.col("model_id").isNotNull())
             .select("vehicle_id", "model_id", "group_id").distinct())
    needed = (fleet.join(moves.select("vehicle_id").distinct(), "vehicle_id", "left_semi")
              .select("model_id", "group_id").distinct())
    pools = fleet.join(needed, ["model_id", "group_id"], "left_semi").checkpoint()
    gaps = free_gaps(pools.select("vehicle_id").distinct(), held.join(moves, BOOKING, "left_anti"))
    found = assign(moves.select(*BOOKING, "s", "e"), pools, gaps.checkpoint())
    columns = ["reservation_id", "vehicle_id", "reservation_start_time", "reservation_end_time"]
    if found is None:
        return moves.select(*columns, F.lit(None).cast("long").alias("new_vehicle_id"))
    return moves.join(found, BOOKING, "left").select(*columns, "new_vehicle_id")
