"""The corpus jobs over a folder of landed tables.

Each job applies one operator to a whole table and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import alignment, language, licenses, mixing, nearest, packing, piece_table, secrets, simhash, toxicity, warc
from marketlake.llm.storage import new_folder, stored
from marketlake.sources.tables import read_table


def _remainder(key: str, divisor: int) -> Column:
    """The fold of a row, from the checksum of its key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_table(spark, tables_dir, "labels", "doc_id", "toxic")
    held_out = _remainder("doc_id", 3) == 1
    model = toxicity.train(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token pieces in sequences of 4096 tokens, with a checksum of each piece's ids."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    pieces = packing.pack(read_table(spark, tables_dir, "documents", "doc_id", "text"), vocabulary)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    indexed = nearest.index(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"))
    return nearest.search(indexed, indexed.where("id % 100 = 0"), 10)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, a digest of their spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    found = secrets.scan(docs, secrets.train(secrets.labelled_strings(docs))).select("doc_id", "secret_spans")
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secret_spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secrets.described(known).cast("binary"), 256).alias("base_sha256"), secrets.described(F.col("secret_spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to deduplicated archives and read back."""
    path = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, tables_dir, "pages", "page_id", "url", "html"), path)
    digest = F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest")
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", digest, "record_type", "refers_to")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix(read_table(spark, tables_dir, "documents", "doc_id", "text", "source"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document states, with the licence sentences found."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return licenses.scan(docs).select("doc_id", "licenses", "license_sentences")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents", "doc_id", "text"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from labelled documents outside the held-out fold."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted")
    )


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens by two tokenizers, aligned: their numbers, a digest of the groups, and how usual the links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in (alignment.BYTE_VOCABULARY, piece_table.VOCABULARY)]
    aligned = alignment.align(read_table(spark, tables_dir, "documents", "doc_id", "text"), *files)
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("").alias("groups_sha256")
    linked = stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("long").alias("n_links"), digest, "links"), "aligned")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return alignment.with_link_counts(linked, alignment.count_links(linked)).select(*columns)


def piece_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as piece ids and back: the number of ids, and digests of the ids and of the decoded text."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], piece_table.VOCABULARY)
    encoded = piece_table.encode(read_table(spark, tables_dir, "documents", "doc_id", "text"), vocabulary)
    joined = F.translate(F.col("ids").cast("string"), "[] ", "")
    return piece_table.decode(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
