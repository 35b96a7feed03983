"""Sink helpers shared by the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

#: Partition columns of tables written by streams.
BATCH_COLUMNS = ("stream_id", "batch_id")


def stream_id(batch: DataFrame) -> str:
    """The id that a stream keeps in its checkpoint, so a new checkpoint has a new one."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch as its own partition of ``table``.  A replayed
    batch replaces its own partition only, so output is exactly once, and a
    stream with a new checkpoint leaves all earlier rows in place."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/stream_id={stream_id(df)}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All committed micro-batches of ``table`` without the partition columns."""
    return spark.read.parquet(table).drop(*BATCH_COLUMNS)


def version_path(batch: DataFrame, table: str, batch_id: int) -> str:
    """Where a table that is replaced as a whole is written after ``batch_id``.
    Versions take two folders in turn, so the one before stays whole meanwhile."""
    return f"{table.rstrip('/')}/stream_id={stream_id(batch)}/version={batch_id % 2}"


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
