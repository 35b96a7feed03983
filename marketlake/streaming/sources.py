"""Streaming sources: landed tables and landed CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.timefmt import instant_wall_clock

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("publish_time", T.TimestampNTZType()),
        T.StructField("data", T.StringType()),
    ]
)

BOARD_SCHEMA = T.StructType(
    [
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("stock_code", T.StringType()),
        *[
            T.StructField(c, T.DoubleType())
            for c in ("ref_px", "ceil_px", "floor_px", "match_px", "total_vol", "high_px", "low_px", "foreign_buy")
        ],
    ]
)


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files anywhere under ``path`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def stream_landed_csv(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed text files under ``path`` as numbered lines: one row per
    line with the file's path, 1-based line number and landing time.  Each
    file is read whole, so a file is never split across micro-batches."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
        .option("recursiveFileLookup", "true")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = reader.load(path).select(
        F.col("path").alias("file_name"),
        F.col("modificationTime").alias("_mtime"),
        F.decode(F.col("content"), "UTF-8").alias("value"),
    )
    body = F.regexp_replace(F.col("value"), r"\r?\n\z", "")
    return files.select(
        "file_name",
        F.posexplode(F.split(body, r"\r?\n", -1)).alias("_pos", "line"),
        instant_wall_clock(F.col("_mtime")).alias("landed_at"),
    ).select("file_name", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line", "landed_at")
