"""Aligning the tokens of two tokenizers on the bytes that they share.

Both tokenizers cut a text at byte offsets.  Where both cut at the same offset,
a group of tokens of the first one covers the same bytes as a group of the
second.  The last tokens of such a pair of groups are linked.

A range of a text's bytes yields a fragment: tokens before its first common
offset, closed groups, and tokens after its last common offset.  Fragments of
neighbouring ranges compose, whichever pair comes first, so that the ranges of
a very long text are tokenized by many tasks and put together in a tree.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm import piece_table
from marketlake.llm.storage import stored
from marketlake.llm.subwords import KnownWords, SpacedWords, spaced, word_starts
from marketlake.llm.words import text_slices

BYTE_VOCABULARY = "byte_bpe_50k.json"
#: Bytes of a long text that one task aligns at a time.
RANGE_BYTES = 1 << 16
#: Words whose tokens a Python worker remembers, about.
CACHED_WORDS = 150_000
#: Words tokenized at once.
WORD_GROUP = 1000
#: Text bytes whose tokens a task holds at once.
SLICE_BYTES = 1 << 19
#: Fragments composed at once.  Two steps cover every text that a row can hold.
FAN = 256

FRAGMENT = (
    "same_bytes boolean, n_a long, n_b long, n_groups long, head_a string, head_b string, body string, tail_a string, tail_b string, "
    "links array<long>"
)
#: The parts of a fragment that are written as text, in order.
SLOTS = ["head_a", "head_b", "body", "tail_a", "tail_b"]
SEPARATORS = ["", ",", "|", ";"]


class TokenPair:
    """Tokens of two tokenizers that change no characters, with the bytes each stands for."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(byte_vocabulary)
        tokenizer.encode_special_tokens = True
        pieces = piece_table.piece_table(piece_vocabulary)
        self.encode = lambda text: np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
        self.known = KnownWords(self._byte_ids, pieces.encode_words, limit=CACHED_WORDS)
        names = tokenizer.get_vocab()
        self.bytes_a = np.zeros(max(names.values()) + 1, np.int64)  # each character of a name stands for one byte
        self.bytes_a[list(names.values())] = [len(name) for name in names]
        self.bytes_b = pc.binary_length(pieces.surfaces.slice(0, len(pieces.names))).to_numpy().astype(np.int64)
        numbers = [str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.written = pa.array([n + s for s in SEPARATORS for n in numbers])
        self.size = len(numbers)

    def _byte_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words by the byte-level tokenizer, and the number of each word's ids.

        Words begin with white space, so that no token spans two of them in a
        row, unless the first one also ends with white space.
        """
        apart = [i + 1 for i, word in enumerate(words) if word[-1].isspace()]
        cuts = sorted({*range(0, len(words), WORD_GROUP), *apart, len(words)})
        ids = np.concatenate([self.encode("".join(words[a:b])) for a, b in pairwise(cuts)])
        ends = np.cumsum([len(word.encode()) for word in words])
        return ids, np.diff(np.searchsorted(np.cumsum(self.bytes_a[ids]), ends) + 1, prepend=0)

    def fragments(self, texts: pa.Array, begin: np.ndarray, end: np.ndarray) -> list[pa.Array]:
        """The fragment of each text between two byte offsets: all tokens that end after the first, and not after the second.

        Each text begins with a space and is either whole or begins and ends where a word does.
        """
        lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        base = np.cumsum(lengths) - lengths
        words, count = SpacedWords(texts), len(texts)
        sides, same = [], np.ones(count, dtype=bool)
        for (ids, cuts), sizes in zip(self.known.ids_of(words), (self.bytes_a, self.bytes_b)):
            text = np.repeat(np.arange(count), np.diff(cuts))
            ends = np.cumsum(sizes[ids])
            before = np.concatenate([[0], ends])[cuts]
            same &= np.diff(before) == lengths
            ends -= before[text]
            sides.append((ids, text, ends))
        kept = []
        for ids, text, ends in sides:
            inside = same[text] & (ends > begin[text]) & (ends <= end[text])
            kept.append((ids[inside].astype(np.int64), text[inside], (ends + base[text])[inside]))
        (ids_a, text_a, ends_a), (ids_b, text_b, ends_b) = kept
        common, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        owner = text_a[last_a]
        n_groups = np.bincount(owner, minlength=count)
        firsts = np.cumsum(n_groups) - n_groups
        rank, side, ids, slot, mark = [], [], [], [], []
        for b, (own, text, ends) in enumerate(kept):
            group = np.searchsorted(common, ends)  # the common offset at which the token's group closes
            nth = group - firsts[text]
            head, tail = (nth == 0), (nth == n_groups[text]) & (n_groups[text] > 0)
            closes = np.zeros(len(own), dtype=bool)
            closes[last_b if b else last_a] = True
            rank.append(group)
            side.append(np.full(len(own), b))
            ids.append(own)
            slot.append(5 * text + np.where(head, b, np.where(tail, 3 + b, 2)))
            mark.append(np.where(closes & ~head, 2 + b, 1))
        rank, side, ids, slot, mark = map(np.concatenate, (rank, side, ids, slot, mark))
        order = np.lexsort((side, rank, slot))  # stable: tokens of a group stay in order
        slot, mark, ids = slot[order], mark[order], ids[order]
        mark[np.diff(slot, append=-1) != 0] = 0  # nothing follows the last token of a part
        cuts = np.searchsorted(slot, np.arange(5 * count + 1))
        parts = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), self.written.take(pa.array(mark * self.size + ids))), "")
        links = pa.ListArray.from_arrays(pa.array(np.append(firsts, len(common)), pa.int32()), pa.array(ids_a[last_a] << 32 | ids_b[last_b]))
        per_text = lambda text: pa.array(np.bincount(text, minlength=count), pa.int64())
        written = [parts.take(pa.array(np.arange(i, 5 * count, 5))) for i in range(5)]
        return [pa.array(same), per_text(text_a), per_text(text_b), pa.array(n_groups, pa.int64()), *written, links]


@functools.lru_cache(maxsize=1)
def token_pair(byte_vocabulary: str, piece_vocabulary: str) -> TokenPair:
    """One pair for all tasks of a Python worker, which so share the words it knows."""
    return TokenPair(byte_vocabulary, piece_vocabulary)


def ranges(text: str, size: int) -> Iterator[tuple[int, str, int, int]]:
    """Ranges of ``size`` bytes of a text with a space before it.

    Per range: its first byte, the words that reach into it, and where in these it begins and ends.
    """
    data = b" " + text.encode()
    words = np.concatenate([[0], word_starts(np.frombuffer(data, np.uint8)), [len(data)]])
    for begin in range(0, len(data), size):
        end = min(begin + size, len(data))
        first, last = words[np.searchsorted(words, begin, side="right") - 1], words[np.searchsorted(words, end)]
        yield begin, data[first:last].decode(), int(begin - first), int(end - first)


def _joined(*parts: Column, by: str = ",") -> Column:
    return F.concat_ws(by, *[F.nullif(p, F.lit("")) for p in parts])


def _compose(left: Column, right: Column) -> Column:
    """The fragment of two neighbouring ranges."""
    closed_l, closed_r = left["n_groups"] > 0, right["n_groups"] > 0
    a, b = _joined(left["tail_a"], right["head_a"]), _joined(left["tail_b"], right["head_b"])
    own = {
        "same_bytes": left["same_bytes"] & right["same_bytes"],
        **{c: left[c] + right[c] for c in ("n_a", "n_b", "n_groups")},
        "head_a": F.when(closed_l, left["head_a"]).otherwise(_joined(left["head_a"], right["head_a"])),
        "head_b": F.when(closed_l, left["head_b"]).otherwise(_joined(left["head_b"], right["head_b"])),
        "body": F.when(closed_l & closed_r, _joined(left["body"], F.concat(a, F.lit("|"), b), right["body"], by=";")).otherwise(
            F.concat(left["body"], right["body"])
        ),
        "tail_a": F.when(closed_r, right["tail_a"]).when(closed_l, a).otherwise(F.lit("")),
        "tail_b": F.when(closed_r, right["tail_b"]).when(closed_l, b).otherwise(F.lit("")),
        "links": F.concat(left["links"], right["links"]),
    }
    return F.struct(*[value.alias(name) for name, value in own.items()])


def composed(fragments: DataFrame, size: int = RANGE_BYTES) -> DataFrame:
    """One fragment per ``row``, from the ``fragment`` of each range that begins at byte ``at``."""
    for span in (size * FAN, 1 << 40):
        in_order = F.array_sort(F.collect_list(F.struct("at", "fragment")))
        rest = lambda parts: F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))
        fragments = (
            fragments.groupBy("row", "key", F.floor(F.col("at") / span).alias("nth"))
            .agg(in_order.alias("parts"))
            .select("row", "key", (F.col("nth") * span).alias("at"), F.reduce(rest(F.col("parts")), F.col("parts")[0]["fragment"], lambda l, r: _compose(l, r["fragment"])).alias("fragment"))
        )
    return fragments


def align(
    docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, text: str = "text", key: str = "doc_id", range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """The tokens of every whole text by a byte-level vocabulary (A) and by a piece vocabulary (B), aligned.

    Texts are read with a space before them.  Per row: ``key``, ``n_a``, ``n_b``, ``n_groups``,
    ``groups`` (``a1,a2|b1;a3|b2,b3``: the ids of each pair of groups) and
    ``links``, the last tokens of each pair as ``a << 32 | b``.

    Null and empty texts, and texts that a tokenizer changes (those with the
    mark that stands for a space), have no tokens.  Repeated rows are aligned
    each; further columns are left out.  Both files must be readable by every
    executor.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    is_long = F.octet_length("text") >= range_bytes
    names = [c.split()[0] for c in FRAGMENT.split(", ")]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(byte_vocabulary, piece_vocabulary)
        for batch in batches:
            for part, texts in text_slices(batch, "text", SLICE_BYTES):
                texts = spaced(texts)
                ends = pc.binary_length(texts).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([part.column("key"), *pair.fragments(texts, np.zeros_like(ends), ends)], ["key", *names])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, own, content in zip(*(batch.column(c).to_pylist() for c in ("row", "key", "text"))):
                for at, words, begin, end in ranges(content, range_bytes):
                    values = [[row], [own], [at], [words], [begin], [end]]
                    types = [batch.schema.field("row").type, batch.schema.field("key").type, pa.int64(), pa.string(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], ["row", "key", "at", "text", "begin", "end"])

    def part_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(byte_vocabulary, piece_vocabulary)
        for batch in batches:
            for part, texts in text_slices(batch, "text", SLICE_BYTES):
                begin, end = (part.column(c).to_numpy() for c in ("begin", "end"))
                found = pair.fragments(texts, begin, end)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("row", "key", "at")), *found], ["row", "key", "at", *names])

    short = rows.where(~is_long).mapInArrow(whole, f"key {kind}, {FRAGMENT}")
    # Long texts are told apart by their place in the table: keys may repeat.
    long = rows.where(is_long).select(F.monotonically_increasing_id().alias("row"), "key", "text")
    pieces = stored(long.mapInArrow(cut, f"row long, key {kind}, at long, text string, begin long, end long"), "text-ranges")
    parts = pieces.repartition("row", "at").mapInArrow(part_of, f"row long, key {kind}, at long, {FRAGMENT}")
    joined = composed(parts.select("row", "key", "at", F.struct(*names).alias("fragment")), range_bytes).select("key", "fragment.*")
    count = lambda c: F.when(F.col("same_bytes"), F.col(c)).otherwise(F.lit(0)).alias(c)
    groups = _joined(F.concat_ws("|", *[F.nullif(F.col(c), F.lit("")) for c in ("head_a", "head_b")]), F.col("body"), by=";")
    return short.union(joined).select(
        F.col("key").alias(key), count("n_a"), count("n_b"), count("n_groups"),
        F.when(F.col("same_bytes"), groups).otherwise("").alias("groups"),
        F.when(F.col("same_bytes"), F.col("links")).otherwise(F.array().cast("array<long>")).alias("links"),
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked: ``link`` and ``count``.

    Of two linked tokens, one's bytes end with the other's.  The vocabularies
    thus bound the number of pairs, to some hundred thousand, whatever the size of the corpus.
    """
    return aligned.select(F.explode("links").alias("link")).groupBy("link").count()


def with_link_counts(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, the links that are among their B token's most frequent ones, and ``count_sum`` over all links, in place of ``links``."""
    table = counts.orderBy("link").toArrow()
    links, found = table["link"].to_numpy().astype(np.int64), table["count"].to_numpy().astype(np.int64)
    most = np.zeros(int((links & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, links & 0xFFFFFFFF, found)
    shared = aligned.sparkSession.sparkContext.broadcast((links, found, found == most[links & 0xFFFFFFFF]))
    kept = [c for c in aligned.columns if c != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, found, best = shared.value
        for batch in batches:
            lists = batch.column("links")
            place = np.searchsorted(links, lists.flatten().to_numpy(zero_copy_only=False))
            cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)])
            sums = [np.diff(np.concatenate([[0], np.cumsum(values[place], dtype=np.int64)])[cuts]) for values in (best, found)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums)], [*kept, "n_best", "count_sum"])

    fields = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    return aligned.mapInArrow(run, f"{fields}, n_best long, count_sum long")
