"""Results that later steps read again: written to the cluster's shared folder."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_DIR_CONF = "spark.checkpoint.dir"


def new_folder(spark: SparkSession, purpose: str) -> str:
    """An unused location in the folder that every executor can reach.

    The session names that folder in ``spark.checkpoint.dir``.  Only a
    single-process local session may leave it unset and gets a temporary one.
    """
    root = spark.conf.get(SHARED_DIR_CONF, None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(f"set {SHARED_DIR_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="marketlake-shared-")
        spark.conf.set(SHARED_DIR_CONF, root)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet and read back: its plan starts at those files,
    so a lost executor costs no recomputation of what came before."""
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def some_rows(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has fewer: those whose key has a low hash.

    The same table gives the same rows, wherever they lie, without a shuffle.
    """
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))


def some_of_each(df: DataFrame, key: str, group: str, rows: int, least: int) -> DataFrame:
    """About ``rows`` rows of ``df``, spread evenly over the values of ``group``.

    Every value gets ``least`` rows at least, or all that it has.  Rows are
    chosen by their key's hash as in ``some_rows``.
    """
    sizes = {r[0]: r[1] for r in df.where(F.col(group).isNotNull()).groupBy(group).count().collect()}
    if not sizes:
        return df.limit(0)
    each = max(least, rows // len(sizes))
    limits = F.map_from_arrays(F.array(*map(F.lit, sizes)), F.array(*[F.lit(int(min(1.0, each / n) * (1 << 30))) for n in sizes.values()]))
    return df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < F.try_element_at(limits, F.col(group)))
