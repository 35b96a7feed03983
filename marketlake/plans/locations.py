"""Where jobs write.

Marts, exports and stream sinks go under ``marketlake.output.dir`` when the
session sets it, else under the session's warehouse folder.  On a cluster,
point them at shared storage.
"""

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "marketlake.output.dir"


def output_root(spark: SparkSession) -> str:
    """The session's output folder for marts, exports and appended tables."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/marketlake"
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A location under the output folder."""
    return "/".join([output_root(spark), *parts])


def new_run_id() -> str:
    """A fresh id for one run's partition of an appended table."""
    return uuid.uuid4().hex[:12]


def dataset_key(tables_dir: str) -> str:
    """A folder name for outputs derived from one input folder, so that runs
    over different inputs never replace each other's marts."""
    import hashlib
    import re

    base = re.sub(r"[^A-Za-z0-9_.-]", "_", tables_dir.rstrip("/").rsplit("/", 1)[-1]) or "tables"
    return base + "-" + hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:8]


def dataset_output(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """A location under the output folder of one input folder."""
    return output_path(spark, dataset_key(tables_dir), *parts)
