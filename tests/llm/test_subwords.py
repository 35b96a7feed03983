"""Piece ids and token alignment against the tokenizer libraries themselves, and the conversation tree against plain Python."""

import hashlib
import os
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.llm import alignment, piece_table, prefix_tree, queries
from tests.conftest import tables

FOLDER = os.environ.get("TOKENIZER_DIR", "")
BYTES, PIECES = os.path.join(FOLDER, alignment.BYTE_VOCABULARY), os.path.join(FOLDER, piece_table.VOCABULARY)

# Made-up texts with white space, marks and characters that tokenizers treat in special ways.
ODD = [
    None, "", " ", "   ", "a  b", "▁", "a ▁ b", "\x00", "a\n  b\t c ", " " * 40 + "x", "é" * 50, "日本語 テキスト…  x", "<s> </s> <unk> <0x41>",
    "<|endoftext|> x", "😀 zz😀", "x" * 3000, "=-" * 200, "don't we'll 12345", "line\nline\n\n line", "a b  c",
]
PARTS = ["a", "the", "in", "g", "ing", "s", " ", " ", "  ", "\n", "▁", "1", "é", "日", "😀", "-", "=", "”", "'ll"]
texts_of_parts = st.lists(st.sampled_from(PARTS), max_size=60).map("".join)


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=PIECES)


@pytest.fixture(scope="module")
def byte_tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(BYTES)
    tokenizer.encode_special_tokens = True
    return tokenizer


@settings(max_examples=300, deadline=None)
@given(texts_of_parts)
def test_piece_ids_equal_the_library(library, text):
    table = piece_table.piece_table(PIECES)
    ids = table.encode(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text)]
    assert table.decode(ids).to_pylist() == [library.decode(library.encode(text))]


def test_decoding_any_ids_equals_the_library(library):
    rng = random.Random(4)
    lists = [rng.choices([*range(3, 259), *range(259, 700)], k=rng.randint(0, 12)) for _ in range(2000)]
    assert piece_table.piece_table(PIECES).decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == library.decode(lists)


def test_piece_job_covers_whole_documents(spark, library):
    got = {r["doc_id"]: r for r in queries.piece_ids(spark, tables("sf0.001")).collect()}
    rows = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet").select("doc_id", "text").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert len(got) == len(rows)
    for doc, text in rows:
        ids = library.encode(text or "")
        assert tuple(got[doc])[1:] == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))


def _brute_alignment(text, byte_tokenizer, library):
    """Groups and links by walking over both token lists."""
    if not text or "▁" in text:
        return 0, 0, 0, "", []
    sides = []
    for ids, size in (
        (byte_tokenizer.encode(" " + text, add_special_tokens=False).ids, lambda i: len(byte_tokenizer.id_to_token(i))),
        (library.encode(text), lambda i: 1 if library.is_byte(i) else len(library.id_to_piece(i).replace("▁", " ").encode())),
    ):
        at, ends = 0, {}
        for i in ids:
            at += size(i)
            ends[at] = i
        sides.append(ends)
    a, b = sides
    groups, links, before = [], [], 0
    for end in sorted(a.keys() & b.keys()):
        groups.append("|".join(",".join(str(i) for e, i in side.items() if before < e <= end) for side in sides))
        links.append(a[end] << 32 | b[end])
        before = end
    return len(a), len(b), len(groups), ";".join(groups), links


@pytest.mark.parametrize("range_bytes", [alignment.RANGE_BYTES, 37])
def test_alignment_equals_a_walk_over_both_token_lists(spark, library, byte_tokenizer, range_bytes):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choices(PARTS, k=rng.randint(1, 200))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("groups", F.lit("other"))
    rows = alignment.align(docs, BYTES, PIECES, range_bytes=range_bytes).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row)[1:] == _brute_alignment(texts[row["doc_id"]], byte_tokenizer, library), texts[row["doc_id"]]


def test_link_counts(spark, library, byte_tokenizer):
    """Counts over all documents, the most usual partner of each piece, and documents without tokens."""
    rows = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet").select("doc_id", "text").collect()
    links = {doc: _brute_alignment(text, byte_tokenizer, library)[4] for doc, text in rows}
    count, most = defaultdict(int), defaultdict(int)
    for own in links.values():
        for link in own:
            count[link] += 1
    for link, n in count.items():
        most[link & 0xFFFFFFFF] = max(most[link & 0xFFFFFFFF], n)
    for row in queries.aligned_tokens(spark, tables("sf0.001")).collect():
        own = links[row["doc_id"]]
        assert (row["n_links"], row["n_best"], row["count_sum"]) == (
            len(own), sum(count[x] == most[x & 0xFFFFFFFF] for x in own), sum(count[x] for x in own),
        )


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert piece_table.decode(piece_table.encode(docs, PIECES), PIECES).count() == 0
    aligned = alignment.align(docs, BYTES, PIECES)
    assert alignment.with_link_counts(aligned, alignment.count_links(aligned)).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.prefix_tree(prefix_tree.turn_lists(turns)).count() == 0


def _brute_tree(conversations):
    """Every node by its sequence of turns."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    totals = {}
    for path in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[path]]
        saved = (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
        totals[path] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    rows = []
    for path, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(own), len(path), parent, len(own), len(children[path]), *totals[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_turns", [prefix_tree.SHARD_TURNS, 50])
def test_tree_equals_brute_force(spark, shard_turns):
    """Half of the conversations are one and the same, so that its nodes lie in many shards."""
    rng = random.Random(3)
    turn = lambda: (rng.choice("ua"), " ".join(rng.choices("xy", k=rng.randint(0, 2))))
    made = {c * 7: tuple(turn() for _ in range(rng.choice([1, 2, 3, 9, 20]))) if c % 2 else (("u", "same x"), ("a", "y")) for c in range(300)}
    rows = [(c, i or None, role or None, text or None, "other") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    lists = prefix_tree.turn_lists(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string"))
    without = [(c,) for c in range(1000001, 1000009)]
    none = spark.createDataFrame(without, "conv_id long").select("conv_id", F.array().cast(lists.schema["turns"].dataType).alias("turns"))
    got = prefix_tree.prefix_tree(lists.union(none), shard_turns).collect()
    assert sorted((tuple(r) for r in got), key=str) == _brute_tree(made | {c: () for c, in without})
