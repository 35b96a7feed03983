"""Reading the landed tables of a market-data folder.

Every table is one Parquet dataset named ``<name>.parquet`` under a root
folder (local path or any Hadoop URI).  Readers select only the columns a job
needs so that the scan prunes the rest.
"""

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import BAR_SCHEMA


def table_path(root: str, name: str) -> str:
    """The location of table ``name`` under ``root``."""
    return root.rstrip("/") + "/" + name + ".parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Table ``name`` under ``root``, pruned to ``columns`` when given."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """The daily history with the fixed eight-column bar schema."""
    return spark.read.schema(BAR_SCHEMA).parquet(table_path(root, "daily_bars"))


def read_listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing")


def read_index_list(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "index_list")


def read_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist")


def read_intraday_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "intraday_lines")


def read_board(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "board_snapshots")


def read_quote_messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_messages")
