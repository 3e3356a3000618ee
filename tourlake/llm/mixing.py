"""Mixing sources to target weights by Pfair scheduling.

Every source is cut into blocks of about equal size.  A source of weight w has its
block number j released at time j / w and due at (j + 1) / w, and at each moment the
released block with the earliest deadline comes next.  So every prefix of the mix
holds each source's share to within one block, for as long as all sources last.
The weights are used as they are, and the schedule runs over all blocks of the corpus:
a shorter one that repeats would round the weights and drift away from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tourlake.llm.words import let, read_rows

#: Blocks in which a source's documents are counted before their sizes are summed up.
BUCKETS = 1024


def tempered_weights(docs: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Target weights (source, weight) that favour small sources: characters to the power ``exponent``."""
    size = F.sum(F.length(F.coalesce("text", F.lit(""))).cast("double") + 1)
    return docs.groupBy("source").agg(F.pow(size, F.lit(exponent)).alias("weight"))


def block_schedule(weights: DataFrame, blocks: DataFrame, period: int = 1000) -> DataFrame:
    """The slot of every block: (source, turn, slot), where ``turn`` counts a source's own blocks.

    ``weights`` has (source, weight), ``blocks`` has (source, blocks).  Slots of sources
    that have run out stay empty.  Each choice depends on those before it, so one task
    goes through all blocks, holding a few numbers for each, and notes where every
    stretch of ``period`` slots begins; the stretches are then written out in parallel.
    """
    kind = weights.schema["source"].dataType.simpleString()
    # Summed in a fixed order, so that the same weights always give the same schedule.
    listed = weights.where("weight > 0").agg(F.array_sort(F.collect_list(F.struct("source", F.col("weight").cast("double").alias("weight")))).alias("all"))
    every = F.aggregate("all", F.lit(0.0), lambda total, s: total + s["weight"])
    shares = listed.select(every.alias("total"), F.inline("all"))
    sized = blocks.select(F.col("source").alias("_sized"), "blocks").where("blocks > 0")
    released = shares.join(sized, F.col("source").eqNullSafe(F.col("_sized"))).select(
        "source", "weight", "total", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("turn")
    ).select(
        F.floor(F.col("turn") * F.col("total") / F.col("weight")).alias("release"),
        F.struct(F.ceil((F.col("turn") + 1) * F.col("total") / F.col("weight")).alias("due"), "source", "turn").alias("block"),
    )
    stretches = (
        released.groupBy(F.floor(F.col("release") / period).alias("stretch")).agg(F.sort_array(F.collect_list(F.struct("release", "block"))).alias("released"))
        .agg(F.sort_array(F.collect_list(F.struct("stretch", "released"))).alias("stretches"))
    )
    placed = lambda waiting, now: F.transform(waiting, lambda b, i: F.struct(b["source"].alias("source"), b["turn"].alias("turn"), (now + i).alias("slot")))

    def release(state: Column, x: Column) -> list[Column]:
        """Fill the slots before the release of ``x`` with the blocks that wait, earliest deadline first."""
        filled = F.least(F.size(state["waiting"]).cast("long"), x["release"] - state["now"]).cast("int")
        waiting = F.concat(F.slice(state["waiting"], filled + 1, F.size(state["waiting"])), F.array(x["block"]))
        return [x["release"].alias("now"), F.sort_array(waiting).alias("waiting"), placed(F.slice(state["waiting"], F.lit(1), filled), state["now"]).alias("order")]

    # Spark copies the state at every step, so the first pass keeps only how each stretch begins.
    block = f"struct<due: bigint, source: {kind}, turn: bigint>"
    moment = lambda state: F.struct(state["now"].alias("now"), state["waiting"].alias("waiting"))
    after = lambda state, x: F.aggregate(x["released"], moment(state), lambda s, r: F.struct(*release(s, r)[:2]))
    begun = lambda state: F.concat(state["begins"], F.array(moment(state)))
    start = F.struct(
        F.lit(0).cast("long").alias("now"), F.expr(f"cast(array() as array<{block}>)").alias("waiting"),
        F.expr(f"cast(array() as array<struct<now: bigint, waiting: array<{block}>>>)").alias("begins"),
    )
    begins = F.aggregate("stretches", start, lambda state, x: let(after(state, x), lambda end: F.struct(end["now"].alias("now"), end["waiting"].alias("waiting"), begun(state).alias("begins"))), begun)
    # The last beginning has no stretch of its own: all that still waits follows there.
    parts = stretches.select("stretches", begins.alias("begins")).select(F.posexplode(F.arrays_zip("stretches", "begins")).alias("part", "x")).repartition("part")
    nothing = F.expr(f"cast(array() as array<struct<source: {kind}, turn: bigint, slot: bigint>>)")

    def fill(state: Column, x: Column) -> Column:
        now, waiting, order = release(state, x)
        return F.struct(now, waiting, F.concat(state["order"], order).alias("order"))

    begin = F.struct(F.col("x.begins.now").alias("now"), F.col("x.begins.waiting").alias("waiting"), nothing.alias("order"))
    filled = F.aggregate("x.stretches.released", begin, fill, lambda state: state["order"])
    return parts.select(F.inline(F.coalesce(filled, placed(F.col("x.begins.waiting"), F.col("x.begins.now")))))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_chars: int = 50_000, period: int = 1000) -> DataFrame:
    """``docs`` (doc_id, text, source) with its place in the mix.

    Adds ``block``, the document's block within its source, and ``position``, that
    block's time in the schedule; reading in order of position gives the mix.  Blocks
    hold about ``block_chars`` characters in an order of documents that looks random
    but is fixed.  ``weights`` (source, weight; ``tempered_weights`` by default) may
    use any unit; a source without a positive weight follows after all others, with
    a null position.

    Every row stays, repeated ones too, and comes exactly once.  Null and empty texts
    count as one character, a null source is a source of its own.  Other columns stay,
    but for earlier ones named ``block`` or ``position``.
    """
    kept = [c for c in docs.columns if c not in ("block", "position")]
    chars = F.length(F.coalesce("text", F.lit(""))).cast("long") + 1
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS))
    # A large source is numbered bucket by bucket, so that no task has to see all of it.
    before = W.partitionBy("_source").orderBy("_bucket").rowsBetween(W.unboundedPreceding, -1)
    sizes = docs.groupBy(F.col("source").alias("_source"), bucket.alias("_bucket")).agg(F.sum(chars).alias("_n"))
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    blocks = sizes.groupBy(F.col("_source").alias("source")).agg(F.ceil(F.sum("_n") / block_chars).alias("blocks"))
    within = W.partitionBy("source", "_own").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", F.length("text")).rowsBetween(W.unboundedPreceding, -1)
    placed = (
        docs.select(*kept, bucket.alias("_own"), chars.alias("_chars"))
        .withColumn("_offset", F.coalesce(F.sum("_chars").over(within), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_own") == F.col("_bucket")), "left")
        .withColumn("block", F.floor((F.col("_start") + F.col("_offset")) / block_chars))
    )
    # A row for each thousand blocks of a source keeps this table small beside the documents.
    shelf = lambda turn: F.floor(F.col(turn) / 1000)
    slots = (
        block_schedule(tempered_weights(docs) if weights is None else weights, blocks, period)
        .groupBy(F.col("source").alias("_planned"), shelf("turn").alias("_shelf")).agg(F.sort_array(F.collect_list(F.struct("turn", "slot")))["slot"].alias("_slots"))
    )
    return placed.join(slots, F.col("source").eqNullSafe(F.col("_planned")) & (shelf("block") == F.col("_shelf")), "left").select(
        *kept, "block", F.get("_slots", (F.col("block") % 1000).cast("int")).alias("position")
    )


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with a place for every document in a mix that favours small sources."""
    return mix_sources(read_rows(spark, tables_dir, "documents"))
