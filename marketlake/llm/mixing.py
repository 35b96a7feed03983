"""Mixing sources to target weights by a low-discrepancy schedule.

The schedule is a row of slots, each of which takes one block of words.  Slot
``t`` looks at the fractional part of ``t`` times the golden ratio; the source
whose share of the cumulated weights covers that point fills the slot.  Such
points cover every interval evenly at all times, so the mix has the right
shares in every stretch, not only at its end.  Within a source, documents are
shuffled by a hash and cut into blocks of equal size; the source's slots take
its blocks in turn and start over when they are used up.  Every source ends at
its target, however small it is.

Everything runs in Spark's own functions.  Running sums and ranks go in two
steps, inside parts and over the parts' totals, so that no task holds a source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Times that a source's words may be used.
MOST_USES = 3
BLOCK_WORDS = 1024
#: Slots that a source gets on average, at least, so that its share comes out well.
SOURCE_SLOTS = 500
GOLDEN = (math.sqrt(5) - 1) / 2
#: Cells between 0 and 1 in which slots look up their source.
CELLS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: ``source_no``, ``source_size`` and ``target`` words.

    ``sizes`` has ``source`` and ``size``.  Sources weigh 1, 2, 3, 1, ... in code
    point order, null last, and share the sum of all sizes.  A target stops at
    ``MOST_USES`` times the source's size; what is over goes to the others by
    weight.  With sources in the order in which they reach that limit, the
    words per unit of weight follow from running sums.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = totals.withColumn("source_no", F.row_number().over(order) - 1)
    weighed = weighed.withColumn("weight", F.pmod("source_no", F.lit(3)) + 1).withColumn("most", F.col("source_size") * MOST_USES)
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, after, everything = (
        by_limit.rowsBetween(Window.unboundedPreceding, -1),
        by_limit.rowsBetween(0, Window.unboundedFollowing),
        Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )
    free = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = weighed.withColumn("level", free / F.sum("weight").over(after))
    # The first source that does not reach its limit at its level sets the level of all that follow.
    reached = F.struct(F.col("most") / F.col("weight"), "source_no", "level")
    settled = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), reached)).over(everything)["level"]
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.coalesce(settled, F.lit(0.0)))
    return level.select("source", "source_no", "source_size", target.alias("target"))


def _running(df: DataFrame, group: str, part: str, order: list, value: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the rows before each one in its group."""
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = df.groupBy(group, part).agg(F.sum(value).alias("part_sum"))
    over = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(group, part, F.coalesce(F.sum("part_sum").over(over), F.lit(0)).alias("part_offset"))
    own = df.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return own.join(offsets, [group, part]).withColumn(name, F.col(name) + F.col("part_offset")).drop("part_offset")


def schedule(targets: DataFrame, block: int) -> DataFrame:
    """``source_no``, ``block`` and ``words``: which block of which source each slot takes, and how many of its words.

    A source has as many slots as its target needs; the last one may take a part
    of its block.  The points give a source a few slots more or less than that:
    those over are left out, and those missing follow after the others.
    """
    size, wanted = F.greatest("source_size", F.lit(1)), F.round("target").cast("long")
    rounds = F.floor(wanted / size)
    blocks = F.ceil(size / block)
    needed = rounds * blocks + F.ceil((wanted - rounds * size) / block)
    plan = targets.select("source_no", "source_size", wanted.alias("wanted"), blocks.alias("blocks"), needed.alias("needed"))
    slots = plan.agg(F.coalesce(F.sum("needed"), F.lit(0))).first()[0]
    everything = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    share = F.col("needed") / max(1, slots)
    low = F.coalesce(F.sum(share).over(everything), F.lit(0.0))
    last = F.max("source_no").over(Window.partitionBy(F.lit(0)))
    ranges = plan.select("source_no", low.alias("low"), F.when(F.col("source_no") == last, 2.0).otherwise(low + share).alias("high"))
    cell = lambda x: F.least(F.floor(x * CELLS), F.lit(CELLS - 1)).cast("int")
    ranges = ranges.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    point = F.pmod((F.col("id") + 0.5) * F.lit(GOLDEN), F.lit(1.0))
    part = F.floor(F.col("id") / max(1, math.isqrt(slots))).alias("part")
    spark = targets.sparkSession
    points = spark.range(slots).select(F.col("id").alias("slot"), part, point.alias("point")).withColumn("cell", cell(F.col("point")))
    covered = (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high"))
    filled = points.join(ranges, "cell").where(covered).select("slot", "part", "source_no")
    ranked = _running(filled, "source_no", "part", ["slot"], F.lit(1), "rank").select("source_no", "rank")
    had = plan.join(filled.groupBy("source_no").agg(F.count("*").alias("had")), "source_no", "left").withColumn("had", F.coalesce("had", F.lit(0)))
    missing = had.where("had < needed").select("source_no", F.explode(F.sequence("had", F.col("needed") - 1)).alias("rank"))
    slot = ranked.union(missing).join(plan, "source_no").where("rank < needed").withColumn("block", F.col("rank") % F.col("blocks"))
    before = F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size") + F.col("block") * block
    return slot.select("source_no", "block", F.least(F.lit(block), F.col("source_size") - F.col("block") * block, F.col("wanted") - before).alias("words"))


def mix(docs: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """How many words of each document the mix takes.

    One row per row of ``docs``: ``key``, ``size`` (words), ``source_size`` and
    ``target`` of its source, and ``taken`` (words, repeats counted).  Texts
    without words have size 0 and are never taken; null sources are a source of
    their own; repeated rows count each.  The same table gives the same mix.
    """
    sizes = stored(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")), "sizes")
    rows, words = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    targets = stored(source_targets(sizes), "targets")
    block = max(1, min(BLOCK_WORDS, words // (SOURCE_SLOTS * max(1, targets.count()))))
    order = F.xxhash64("key", F.lit("mix"))
    dealt = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop("source")
    dealt = dealt.withColumn("order", order).withColumn("part", F.pmod("order", F.lit(max(1, math.isqrt(rows)))))
    placed = stored(_running(dealt, "source_no", "part", ["order", "key", "size"], F.col("size"), "first"), "placed")
    end = F.col("first") + F.col("size")
    number = F.explode(F.sequence(F.floor(F.col("first") / block), F.floor((end - 1) / block))).alias("block")
    pieces = placed.where("size > 0").select("key", "source_no", "first", end.alias("end"), number)
    # Uses of a block differ only in how many of its first words they take.
    uses = schedule(targets, block).groupBy("source_no", "block", "words").agg(F.count("*").alias("uses"))
    inside = F.least("end", F.col("block") * block + F.col("words")) - F.greatest("first", F.col("block") * block)
    used = F.greatest(inside, F.lit(0)) * F.col("uses")
    taken = pieces.join(uses, ["source_no", "block"]).groupBy("source_no", "first").agg(F.sum(used).alias("taken"))
    # A document is known by its first word's place in its source.
    out = placed.withColumn("place", F.when(F.col("size") > 0, F.col("first")))
    taken = taken.withColumnRenamed("first", "place")
    return out.join(taken, ["source_no", "place"], "left").select(
        F.col("key").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def first_words(text: Column, count: Column) -> Column:
    """The text up to its ``count``-th word."""
    rest = F.regexp_replace(text, r"^[\x20\x09-\x0D]+", "")
    after = F.element_at(F.split(rest, r"[\x20\x09-\x0D]+", count + 1), -1)
    return F.substring(rest, F.lit(1), F.length(rest) - F.length(after))


def mixed_documents(docs: DataFrame, taken: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, whole, and once more cut
    short if it takes a part.  ``taken`` is the result of ``mix``; rows that it
    does not take go.  ``n_chars``, if there, is set to the new length."""
    plan = taken.groupBy(key).agg(F.max("size").alias("_size"), F.max("taken").alias("_taken")).where("_taken > 0")
    uses = F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")))
    # The plan grows with the documents, so it is never broadcast.
    rows = docs.join(plan.hint("merge"), key).withColumn("_use", F.explode(uses))
    left = F.col("_taken") - (F.col("_use") - 1) * F.col("_size")
    cut = F.when(left < F.col("_size"), first_words(F.col(text), left.cast("int"))).otherwise(F.col(text))
    out = rows.withColumn(text, cut)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
