"""Spreading hot groups over tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_CHUNK = 100_000


def explode_copies(groups: DataFrame, copies: str, out: str = "copy_no", chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """One row per copy (numbered 1..copies) of each aggregated group.

    Groups are cut into chunks of copies that are dealt to tasks by hash, so
    that one group with a large share of all rows never expands in one task.
    """
    n = F.col(copies)
    last = F.floor((n - 1) / chunk)
    chunks = groups.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    dealt = chunks.repartition(F.xxhash64(*chunks.columns))
    number = F.sequence(F.col("_chunk") * chunk + 1, F.least((F.col("_chunk") + 1) * chunk, n))
    return dealt.withColumn(out, F.explode(number)).drop("_chunk")


def ordinal_in_blocks(
    df: DataFrame,
    group: list[str],
    order: list[str],
    blocks: list[Column],
    out: str,
) -> DataFrame:
    """``row_number()`` over ``group`` ordered by ``order``, computed so that
    no window holds more than one block of rows.

    ``blocks`` cut each group into consecutive pieces of the ordering (for
    example ticker, then a range of ids).  Block sizes are counted, each
    block's offset is a running sum over the table of blocks, and rows are
    numbered inside their block and shifted by its offset.  The block table
    holds one row per block.  A group as large as a third of the data is thus
    numbered by many tasks.
    """
    names = [f"_block{i}" for i in range(len(blocks))]
    keyed = df.select("*", *[b.alias(n) for b, n in zip(blocks, names)])
    sizes = keyed.groupBy(*group, *names).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, *names, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*group, *names).orderBy(*order)
    # The block table comes out of an aggregation, so adaptive execution sees
    # its real size and broadcasts it when small; no extra pass to count it.
    numbered = keyed.join(offsets, [*group, *names]).withColumn(
        out, (F.col("_offset") + F.row_number().over(inside)).cast("bigint")
    )
    return numbered.drop("_offset", *names)
