"""Table sinks: replace a mart, or append to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def overwrite_table(df: DataFrame, target: str, fmt: str = "parquet") -> str:
    """Replace the table at ``target`` with ``df``; running twice leaves one copy."""
    df.write.format(fmt).mode("overwrite").save(target)
    return target


def append_table(df: DataFrame, target: str, schema: StructType | None = None, fmt: str = "parquet") -> str:
    """Append ``df`` to the table at ``target``, conformed to ``schema`` when given."""
    if schema is not None:
        df = df.to(schema)
    df.write.format(fmt).mode("append").save(target)
    return target


def read_back(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """A written table read back."""
    return spark.read.format(fmt).load(target)


def append_run(df: DataFrame, target: str, run_id: str, fmt: str = "parquet") -> DataFrame:
    """Add one run's rows to the table at ``target`` as partition
    ``run_id=<run_id>`` and return that partition read back.  A retried run
    with the same id replaces its own partition only."""
    path = f"{target.rstrip('/')}/run_id={run_id}"
    df.write.format(fmt).mode("overwrite").save(path)
    return df.sparkSession.read.format(fmt).load(path)


def publish_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Replace the catalogue table ``name``, stored at ``location``, and return it read by that name."""
    df.write.mode("overwrite").format("parquet").option("path", location).saveAsTable(name)
    return df.sparkSession.table(name)
