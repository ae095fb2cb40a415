"""Mix sources to target weights by Sainte-Laguë apportionment.

Every source gets a target number of words: its weight's share of the budget,
but never more than ``max_repeats`` times what it holds; what a small source
cannot take is shared out again by weight.  Documents are dealt to shards, a
large source to many and a small one to a single shard.  Within a shard,
blocks of ``block_words`` words go to the sources with the highest quotients
``target / (2 * seats + 1)``, which gives each source a whole number of blocks.
The source then takes that many blocks from its documents in a seeded random
order, starting over when it runs out.

Blocks are only counted, never built, so small ones cost nothing and follow
the targets closely.  No window holds more than one source's part of a shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalytics.llm.joins import broadcast_if_small
from rentalytics.operators.numbering import number_rows
from rentalytics.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, repeating, for the sources in code-point order (null last)."""
    return (number_rows(sources, [F.col("source").asc_nulls_last()], "_no")
            .withColumn("weight", (1 + (F.col("_no") - 1) % cycle).cast("double")).drop("_no"))


def capped_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add ``target``: the budget split by ``weight``, at most ``max_repeats`` times ``source_size`` each.

    All sources below their cap get the same words per unit of weight.  That
    level only rises while capped sources leave the split, so it settles after
    a few passes over one row per source.
    """
    cap = F.col("source_size") * max_repeats
    level, capped_before = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        capped, held, weight = sources.agg(
            F.count(F.when(full, 1)), F.coalesce(F.sum(F.when(full, cap)), F.lit(0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if capped == capped_before or not weight:
            break
        level, capped_before = (budget - held) / weight, capped
    target = F.least(cap, F.col("weight") * level) if weight else cap
    return sources.withColumn("target", target.cast("double"))


def sainte_lague(cells: DataFrame, block_words: int) -> DataFrame:
    """Add ``blocks``: the blocks each row of ``cells`` (shard, group, share) wins in its shard.

    The divisors ``total / (seats - n/2)`` and ``total / (seats + n/2)`` for
    ``n`` competitors bound every source's seats from below and above, so only
    the few seats between the bounds are ranked by quotient.
    """
    shard = Window.partitionBy("shard")
    half = F.col("_n") / 2
    bounded = (cells.withColumn("_total", F.sum("share").over(shard))
               .withColumn("_n", F.count(F.lit(1)).over(shard))
               .withColumn("_seats", F.round(F.col("_total") / block_words))
               .withColumn("_fair", F.when(F.col("_total") > 0, F.col("share") / F.col("_total")).otherwise(0.0))
               .withColumn("_low", F.greatest(F.lit(0), F.floor(F.col("_fair") * (F.col("_seats") - half) - 0.5)))
               .withColumn("_high", F.floor(F.col("_fair") * (F.col("_seats") + half) + 1.5))
               .withColumn("_open", F.col("_seats") - F.sum("_low").over(shard)))
    quotient = F.col("share") / (2 * F.col("_seat") + 1)
    ranked = (bounded.withColumn("_seat", F.explode(F.sequence("_low", "_high")))
              .withColumn("_rank", F.row_number().over(shard.orderBy(quotient.desc(), "group", "_seat"))))
    won = F.count(F.when((F.col("_rank") <= F.col("_open")) & (F.col("share") > 0), 1))
    return (ranked.groupBy("shard", "group").agg((F.first("_low") + won).alias("blocks")))


def mix_sources(docs: DataFrame, *, weights=cyclic_weights, budget_share: float = 1.0, max_repeats: int = 3,
                block_words: int = 16, shard_words: int = 500_000, seed: int = 17) -> DataFrame:
    """Decide how many words the mix takes from every document.

    ``docs`` needs ``doc_id``, ``source`` and ``size`` (its words); other
    columns pass through.  ``weights`` adds ``weight`` to one row per source.
    Adds ``source_size``, ``target`` (its source's, in words) and ``taken``
    (repeats counted; at most ``max_repeats`` times ``size``), replacing columns
    of those names.

    The same rows give the same result on every run.  Documents without a
    source form a source of their own; empty documents take 0; rows repeated
    in full are counted like others and share what is taken of them; an empty
    table stays empty.

    Only ids and sizes are shuffled.  What each source takes from a shard comes
    down to one document where it stops, so wide rows stay where they are.
    """
    checkpoint_dir(docs.sparkSession)
    docs = (docs.drop("source_size", "target", "taken")
            .withColumn("_group", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    sizes = docs.select("_group", "source", "doc_id", "size").checkpoint()
    sources = (sizes.groupBy("_group").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
               .checkpoint())
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    shards = -(-total // shard_words) or 1
    spread = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))
    planned = (capped_targets(weights(sources), total * budget_share, max_repeats)
               .select("_group", "source_size", "target", spread.alias("_spread")).checkpoint())

    shard = F.pmod(F.xxhash64("_group") % shards + F.pmod("_lot", "_spread"), F.lit(shards))
    planned = broadcast_if_small(planned, planned.count())

    def named(rows: DataFrame) -> DataFrame:
        return (rows.join(planned, "_group").withColumn("_lot", F.xxhash64(F.lit(seed), "doc_id", "size"))
                .withColumn("_shard", shard))

    # Dealt by source and shard: by source alone, the largest one would be a single task's work.
    dealt = (named(sizes).groupBy("_group", "_shard", "_lot", "doc_id", "target", "source_size")
             .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("_rows")).repartition("_group", "_shard"))
    cells = (dealt.groupBy("_shard", "_group")
             .agg(F.sum("size").alias("_cell"), F.first("target").alias("target"), F.first("source_size").alias("held")))
    share = F.when(F.col("held") > 0, F.col("target") * F.col("_cell") / F.col("held")).otherwise(0.0)
    quotas = sainte_lague(cells.select(F.col("_shard").alias("shard"), F.col("_group").alias("group"),
                                       share.alias("share")), block_words)

    cell = Window.partitionBy("_group", "_shard")
    before = F.sum("size").over(cell.orderBy("_lot", "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    wanted = F.least(F.col("_blocks") * block_words, F.col("_cell") * max_repeats)
    passes = F.when(F.col("_cell") > 0, F.floor(F.col("_wanted") / F.col("_cell"))).otherwise(0)
    # A source goes through its documents in order and stops in one of them: that is all the documents need to know.
    rest = F.col("_wanted") - F.col("_passes") * F.col("_cell") - F.col("_before")
    last = F.max(F.when(F.col("_rest") > 0, F.struct(F.struct("_lot", "doc_id").alias("place"), F.floor(
        F.least("_rest", "size") / F.col("_rows")).alias("part"))))
    stops = (dealt.withColumn("_before", F.coalesce(before, F.lit(0))).withColumn("_cell", F.sum("size").over(cell))
             .join(quotas.select(F.col("group").alias("_group"), F.col("shard").alias("_shard"),
                                 F.col("blocks").alias("_blocks")), ["_group", "_shard"])
             .withColumn("_wanted", wanted).withColumn("_passes", passes).withColumn("_rest", rest)
             .groupBy("_group", "_shard").agg(F.first("_passes").alias("_passes"), last.alias("_last")).checkpoint())
    place = F.struct("_lot", "doc_id")
    more = (F.when(place < F.col("_last.place"), F.col("size")).when(place == F.col("_last.place"), F.col("_last.part"))
            .otherwise(0))
    return (named(docs).join(broadcast_if_small(stops, stops.count()), ["_group", "_shard"])
            .withColumn("taken", (F.col("_passes") * F.col("size") + more).cast("long"))
            .select(*[c for c in docs.columns if c != "_group"], "source_size", "target", "taken"))
