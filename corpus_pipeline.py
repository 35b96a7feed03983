"""From raw documents to training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import language, mixing, packing, secrets, simhash
from marketlake.llm.storage import stored
from marketlake.sources.tables import read_table


def with_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_id``: the doc_id, or a number made from the text where that is null."""
    return docs.withColumn("_id", F.coalesce("doc_id", F.shiftrightunsigned(F.xxhash64("text"), 1)))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; the others go."""
    return language.identify(docs, language.train(docs)).where("lang_accepted").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id.

    Repeated rows of that document are repeats too, and go.
    """
    named = with_ids(docs)
    kept = simhash.near_duplicates(named, key="_id").where("_id = component_id").select("_id").distinct()
    return named.join(kept.hint("merge"), "_id", "left_semi").dropDuplicates(["_id"]).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    found = secrets.scan(docs, secrets.train(secrets.labelled_strings(docs)))
    clean = found.withColumn("text", secrets.redacted(F.col("text"), F.col("secret_spans")))
    changed = F.when(F.size("secret_spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", changed).select(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    named = with_ids(docs)
    return mixing.mixed_documents(named, stored(mixing.mix(named, key="_id"), "mix"), key="_id").select(*docs.columns)


def token_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as token pieces placed in sequences of equal length."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_each_group),
    ("secret scans", without_secrets),
    ("mixing sources to target weights", weighted_mix),
    ("packing", token_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
