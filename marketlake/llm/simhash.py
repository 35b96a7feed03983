"""Near-duplicate texts by SimHash, with exact comparison of all candidates.

A text's fingerprint has 64 bits: each is the majority of that bit over the
hashes of the text's word shingles.  Two fingerprints link when they differ in
few bits, and texts belong together when a chain of links joins them.

Equal fingerprints count once.  If two fingerprints differ in at most ``r``
bits and are cut into ``BANDS`` bands, at least ``BANDS - r`` bands agree, so
partners meet under one of the keys that such bands form.  Under each key the
fingerprints lie in tiles sorted by their number of set bits; tiles whose
numbers lie further apart than ``r`` are skipped, and the others are compared
by exclusive-or and bit count.  Keys shared by very many fingerprints are cut
into pairs of parts, which different tasks compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.components import smallest_reachable
from marketlake.llm.storage import stored
from marketlake.llm.words import text_slices

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BANDS = 5
#: Fingerprints compared at once with as many others.
TILE = 1024
#: Fingerprints under one key that one task compares; more are cut into parts.
PART = 4096
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a whole text; 0 for a text without words.

    Words are runs without ASCII white space, with A-Z in lower case; repeated
    shingles count each time, and a text with fewer words is one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    joined = b" ".join(words)
    stops = (ends[shingle - 1 :] - 1).tolist() or [len(joined)]
    starts = [0, *ends[: len(stops) - 1].tolist()]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops)]), np.uint8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8 << 14):  # long texts in parts, to bound memory
        counts += np.unpackbits(hashes[at : at + (8 << 14)].reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(stops)).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``key`` and ``bits`` (the fingerprint as a signed long) of every row; null texts count as empty."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                bits = np.array([fingerprint(x, shingle) for x in texts.to_pylist()], dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(bits)], ["key", "bits"])

    return rows.mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, bits long").withColumnRenamed("key", key)


def linked_stars(bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the given distinct fingerprints as all their close pairs would:
    positions of members, and of the first member of each one's group."""
    order = np.argsort(np.bitwise_count(bits), kind="stable")
    values, counts = bits[order], np.bitwise_count(bits[order]).astype(np.int16)
    free = np.ones(len(values), bool)
    members, centres = [], []
    while len(rest := np.flatnonzero(free)) > 1:
        centre, free[rest[0]] = rest[0], False
        front = rest[:1]
        while len(front):
            found = []
            for a in range(0, len(front), TILE):
                own = front[a : a + TILE]
                others = np.flatnonzero(free)
                for b in range(0, len(others), TILE):
                    tile = others[b : b + TILE]
                    if counts[tile[0]] - counts[own].max() > radius or counts[own].min() - counts[tile[-1]] > radius:
                        continue
                    near = (np.bitwise_count(values[own][:, None] ^ values[tile][None, :]) <= radius).any(axis=0)
                    free[tile[near]] = False
                    found.append(tile[near])
            front = np.sort(np.concatenate(found)) if found else rest[:0]
            members.append(front)
            centres.append(np.full(len(front), centre))
    if not members:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return order[np.concatenate(members)], order[np.concatenate(centres)]


def _band_keys(radius: int) -> list:
    """A key for each choice of bands that agree between fingerprints ``radius`` bits apart."""
    edges = np.linspace(0, 64, BANDS + 1).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, BANDS - radius)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), F.col("bits").bitwiseAND(F.lit(signed).cast("long"))))
    return keys


def close_pairs(nodes: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the ids of fingerprints at most ``radius`` bits apart.

    ``nodes`` has distinct ``bits`` and an ``id`` each.  The links join the same
    groups as all close pairs do, but are at most as many as the fingerprints
    under each key.
    """
    if not 0 <= radius < BANDS:
        raise ValueError(f"radius must be from 0 to {BANDS - 1}")
    keyed = nodes.select("id", "bits", F.explode(F.array(*_band_keys(radius))).alias("key"))
    # Parts of a crowded key: every pair of parts meets in one task.
    crowded = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > PART)
    crowded = crowded.select("key", F.ceil(F.col("n") / PART).cast("int").alias("parts"))
    spread = keyed.join(crowded, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")),
    )
    dealt = spread.select("id", "bits", "key", F.explode(pairs).alias("pair"))
    dealt = dealt.select("id", "bits", F.xxhash64("key", "pair.low", "pair.high").alias("key"))
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(tasks, "key").sortWithinPartitions("key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            new = [batch.column(n).to_numpy(zero_copy_only=False) for n in ("key", "id", "bits")]
            rest = [np.concatenate(x) for x in zip(rest, new)]
            last = int(np.searchsorted(rest[0], rest[0][-1])) if len(rest[0]) else 0
            if last:  # the last key may go on in the next batch
                yield _links(*(x[:last] for x in rest), radius)
                rest = [x[last:] for x in rest]
        yield _links(*rest, radius)

    return dealt.select("key", "id", "bits").mapInArrow(run, "a long, b long").distinct()


def _links(keys: np.ndarray, ids: np.ndarray, bits: np.ndarray, radius: int) -> pa.RecordBatch:
    bits = bits.view(np.uint64)
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else np.zeros(1, int)
    sizes = np.diff(edges)
    pairs = edges[:-1][sizes == 2]  # most keys have two fingerprints at most
    near = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= radius] if len(pairs) else pairs
    a, b = [ids[near]], [ids[near + 1]]
    for start, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2]):
        member, centre = linked_stars(bits[start : start + size], radius)
        a.append(ids[start + member])
        b.append(ids[start + centre])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a), pa.int64()), pa.array(np.concatenate(b), pa.int64())], ["a", "b"])


def near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS
) -> DataFrame:
    """``key``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    ``component_id`` is the smallest key reachable over links between
    fingerprints at most ``radius`` bits apart, the row's own included.  Texts
    without words share fingerprint 0.  A row with a null key gets the
    component of its fingerprint; repeated rows give repeated results; an
    empty table gives none.  Keys must be whole numbers.
    """
    marked = stored(fingerprints(docs, text, key, shingle), "simhash")
    nodes = marked.groupBy("bits").agg(F.min(key).cast("long").alias("id")).where("id is not null")
    groups = smallest_reachable(close_pairs(nodes, radius))
    named = nodes.join(groups, "id", "left").select("bits", F.coalesce("smallest", "id").alias("component_id"))
    return marked.join(named, "bits", "left").select(
        key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
