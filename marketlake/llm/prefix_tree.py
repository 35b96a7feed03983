"""The tree of shared beginnings of conversations.

Every distinct sequence of first turns is a node; the conversations that start
with it are its members.  Training on the tree instead of on each conversation
saves the tokens of turns that several conversations share.

Conversations are sorted by their turns and cut into shards of neighbours.  In
a shard, each row of a padded matrix holds a conversation's turn ids; once the
rows are sorted, a node starts wherever a column, or one before it, changes.
Only nodes that hold a shard's first or last conversation can go on in another
shard: those are few and are put together afterwards.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Turns whose ids a task holds at once, about.
SHARD_TURNS = 1 << 20
#: Columns of the padded matrix; longer conversations continue in a further one.
COLUMNS = 8
PAD = -1

NODE = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, words long, ends string, shard long"
)


def turn_lists(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array with each turn's 127-bit id and number of words.

    Turns are equal if their role and text are; null counts as empty.  They
    stand in the order of ``order``, null first; turns of one conversation with
    the same number are ordered by their ids.  A conversation's ids lie in one
    row, with 20 bytes a turn.
    """
    who, what = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    ids = turns.select(
        F.col(key).cast("long").alias("conv_id"),
        F.struct(
            F.col(order).alias("at"),
            F.xxhash64(F.lit(0), who, what).bitwiseAND(F.lit((1 << 63) - 1)).alias("a"),
            F.xxhash64(F.lit(1), what, who).alias("b"),
            F.regexp_count(what, F.lit(WORD)).alias("words"),
        ).alias("turn"),
    )
    in_order = F.array_sort(F.collect_list("turn"))
    return ids.groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t["a"], t["b"], t["words"])).alias("turns"))


@dataclass
class Level:
    """The nodes of one depth, in the order of their turns."""

    parent: np.ndarray
    convs: np.ndarray
    members: np.ndarray
    words: np.ndarray
    ends: pa.Array
    ended: np.ndarray
    turn: np.ndarray  # the two halves of the last turn's id
    shared: np.ndarray = field(init=False)  # may go on in another shard

    def __post_init__(self) -> None:
        self.shared = np.zeros(len(self.parent), dtype=bool)


def _ended(nodes: np.ndarray, convs: np.ndarray, size: int) -> tuple[pa.Array, np.ndarray]:
    """Each node's own conversations, joined by commas, and their number."""
    counts = np.bincount(nodes, minlength=size)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    names = pa.array(convs, pa.int64()).cast(pa.string())
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), names), ","), counts


def levels(convs: np.ndarray, sizes: np.ndarray, ids: np.ndarray, words: np.ndarray) -> list[Level]:
    """The tree of some conversations: ``ids`` (two columns) and ``words`` hold all their turns, one conversation after another."""
    firsts = np.cumsum(sizes) - sizes
    ended = np.sort(convs[sizes == 0])
    none = np.zeros(1, np.int64)
    out = [Level(none, convs.min(keepdims=True), np.array([len(convs)]), none, *_ended(np.zeros(len(ended), int), ended, 1), np.zeros((1, 2), np.int64))]
    node = np.zeros(len(convs), np.int64)  # of each conversation, at the last depth
    for start in range(0, int(sizes.max()), COLUMNS):
        rows = np.flatnonzero(sizes > start)
        inside = sizes[rows, None] > start + np.arange(COLUMNS)
        matrix = np.full((len(rows), COLUMNS, 2), PAD, np.int64)
        matrix[inside] = ids[(firsts[rows, None] + start + np.arange(COLUMNS))[inside]]
        keys = matrix.reshape(len(rows), -1).T[::-1]
        order = np.lexsort((convs[rows], *keys, node[rows]))
        rows, inside, matrix = rows[order], inside[order], matrix[order]
        changed = np.ones((len(rows), COLUMNS + 1), dtype=bool)
        changed[1:, 0] = np.diff(node[rows]) != 0
        changed[1:, 1:] = (matrix[1:] != matrix[:-1]).any(axis=2)
        changed = np.logical_or.accumulate(changed, axis=1)[:, 1:]
        for column in range(COLUMNS):
            here = np.flatnonzero(inside[:, column])
            if not len(here):
                break
            own, starts = rows[here], np.flatnonzero(changed[here, column])
            parent = node[own[starts]]
            node[own] = np.cumsum(changed[here, column]) - 1
            last = own[sizes[own] == start + column + 1]
            turn = firsts[own[starts]] + start + column
            out.append(
                Level(
                    parent, np.minimum.reduceat(convs[own], starts), np.diff(np.append(starts, len(own))), words[turn],
                    *_ended(node[last], convs[last], len(starts)), ids[turn],
                )
            )
    return out


def _mark_shared(tree: list[Level]) -> None:
    """Mark the nodes that hold the first or the last conversation."""
    first = last = 0
    tree[0].shared[0] = True
    for above, level in zip(tree, tree[1:]):
        children = np.searchsorted(level.parent, [first, first + 1, last, last + 1]) if last >= 0 or first >= 0 else []
        begins = first >= 0 and not above.ended[first] and children[0] < children[1]
        goes_on = last >= 0 and children[2] < children[3]
        first, last = int(children[0]) if begins else -2, int(children[3]) - 1 if goes_on else -2
        level.shared[[n for n in (first, last) if n >= 0]] = True
        if first < 0 and last < 0:
            break


def shard_nodes(convs: np.ndarray, sizes: np.ndarray, ids: np.ndarray, words: np.ndarray, shard: int) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard, level by level.

    Nodes that may go on elsewhere have a ``key``; their children, leaves and
    saved tokens leave out what such nodes below them hold.
    """
    tree = levels(convs, sizes, ids, words)
    _mark_shared(tree)
    keys: list[dict[int, bytes]] = [{0: b""}]
    for level in tree[1:]:
        digest = lambda n: hashlib.md5(keys[-1][int(level.parent[n])] + level.turn[n].tobytes()).digest()
        keys.append({int(n): digest(n) for n in np.flatnonzero(level.shared)})
    below = [np.zeros(0, np.int64)] * 3
    parent = np.zeros(0, np.int64)
    for depth in range(len(tree) - 1, -1, -1):
        level, size = tree[depth], len(tree[depth].parent)
        total = lambda values: np.bincount(parent, values, size).astype(np.int64)
        children, leaves, saved = (total(values) for values in below)
        whole = ~level.shared
        leaves += whole & (children == 0)
        saved += np.where(whole, (level.members - 1) * level.words, 0)
        above = tree[depth - 1] if depth else None
        key = [keys[depth].get(n) for n in range(size)] if level.shared.any() else [None] * size
        parent_key = [keys[depth - 1].get(int(p)) for p in level.parent] if depth and above.shared.any() else [None] * size
        parent_conv = pa.array(above.convs[level.parent]) if depth else pa.nulls(size, pa.int64())
        columns = [
            pa.array(key, pa.binary()), pa.array(parent_key, pa.binary()), level.convs, np.full(size, depth), parent_conv, level.members,
            children, leaves, saved, level.words, level.ends, np.full(size, shard),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in NODE.split(", ")])
        below = [np.ones(int(whole.sum()), np.int64), leaves[whole], saved[whole]]
        parent = level.parent[whole]


def _shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of sorted conversations, taken about ``shard_turns`` turns at a time."""
    held: list[pa.RecordBatch] = []
    shard, turns = TaskContext.get().partitionId() << 32, 0

    def nodes() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        lists = table["turns"].combine_chunks()
        flat = lists.flatten()
        a, b, words = (flat.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
        return shard_nodes(table["conv_id"].to_numpy(), sizes, np.stack([a, b], axis=1), words, shard)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            turns += len(batch.column("turns").flatten()) + batch.num_rows
        if turns >= shard_turns:
            yield from nodes()
            held, turns, shard = [], 0, shard + 1
    if held:
        yield from nodes()


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Children, leaves and saved tokens of the nodes that shards share, added up from the deepest to the root."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    place = pc.index_in(table["parent_key"], value_set=table["key"].combine_chunks())
    parent = pc.fill_null(place, -1).to_numpy().astype(np.int64)
    take = lambda name: table[name].to_numpy().astype(np.int64)
    depth, convs, members, children, leaves, saved = map(take, ("depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"))
    saved += (members - 1) * take("words")
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        leaves[level] += children[level] == 0
        inner = level[depth[level] > 0]
        for total, own in ((children, np.ones_like(inner)), (leaves, leaves[inner]), (saved, saved[inner])):
            np.add.at(total, parent[inner], own)
    parent_conv = pa.array(convs[parent], mask=depth == 0)
    columns = [table["key"].combine_chunks(), convs, depth, parent_conv, members, children, leaves, saved]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in JOINED.split(", ")])


JOINED = "key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per key over its parts, which arrive in order; only the running digest is held."""
    key, digest = None, None
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for own, part in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if digest is None or own != key:
                if digest is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = own, hashlib.sha256(part.encode())
            else:
                digest.update(b"," + part.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["key", "digest"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "digest"])


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def prefix_tree(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The tree of ``conversations`` as ``turn_lists`` gives them, one row per node.

    * ``conv_id``: the smallest member; ``depth``: turns from the root, which has none
    * ``parent_conv_id``: the parent's ``conv_id``, null for the root
    * ``n_convs``: members; ``n_children``; ``n_leaves``: childless nodes in the subtree, the node itself included
    * ``saved_tokens``: over the subtree, the words of each node's last turn, for every member but one
    * ``ends_sha256``: checksum of the members without further turns, ascending and joined by commas

    Conversations without turns belong to the root; no conversations give no nodes.
    """
    lists = stored(conversations.select("conv_id", "turns"), "conversations")
    shards = lists.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    nodes = stored(shards.mapInArrow(functools.partial(_shards, shard_turns=shard_turns), NODE), "conversation-nodes")
    shared = nodes.where(F.col("key").isNotNull())
    parts = shared.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.first("words").alias("words"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    )
    # Two paths per shard of a million turns: little enough for one task.
    joined = stored(parts.repartition(1).mapInArrow(_joined, JOINED), "shared-nodes")
    chunks = shared.where("ends != ''").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    digests = chunks.mapInArrow(_digests, "key binary, digest string")
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole = nodes.where(F.col("key").isNull()).withColumn("ends_sha256", _sha256(F.col("ends")))
    parents = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    whole = whole.join(parents, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("_parent", "parent_conv_id"))
    ends = F.coalesce("digest", _sha256(F.lit("")))
    return whole.select(*result).union(joined.join(digests, "key", "left").withColumn("ends_sha256", ends).select(*result))
