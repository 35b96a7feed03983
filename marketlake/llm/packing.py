"""Packing documents into token sequences of equal length with little padding.

Documents arrive one after another.  Full windows are cut off a long document;
the rest goes into a partly filled window.  Which one is chosen from the array
of levels, which counts the open windows by fill: the sum of the squared
counts must stay smallest, so that open windows keep many different fills and
later documents find a fitting gap.  When a block of documents is through, the
emptiest windows are cut up to fill the gaps of the fullest ones, and the one
window left open takes part in the next block.

Each task packs the documents it reads, in one pass and without a shuffle, and
ends with at most one padded sequence.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.words import WordBatch, text_slices

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
VOCABULARY = "word_bpe_49k.json"
#: Tokens that a task packs and holds at once.
BLOCK_TOKENS = 3 << 20
#: Words whose token ids a Python worker remembers, about.
CACHED_WORDS = 500_000
WORD_GROUP = 1000
#: What the tokenizer tokenizes by itself; the last token of each such part has ``PART_END`` in its name.
PART = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\t-\r\x85\p{Z}\p{L}\p{N}]+")
PART_END = "</w>"


class WordTokens:
    """Token ids of texts, for a tokenizer that never joins text across white space.

    Words are tokenized once and remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        names = self.tokenizer.get_vocab()
        self.ends_part = np.zeros(max(names.values()) + 1, dtype=bool)
        self.ends_part[[i for name, i in names.items() if name.endswith(PART_END)]] = True
        self._forget()

    def _forget(self) -> None:
        """Start with no known words; word ``i`` has the ids from ``ends[i]`` up to ``ends[i + 1]``."""
        self.words, self.ids, self.ends = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: pa.Array) -> None:
        encode = lambda text: np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
        ids, sizes = [self.ids], [np.diff(self.ends)]
        for at in range(0, len(words), WORD_GROUP):  # one group at a time: what the tokenizer returns is many times larger than the ids
            group = words.slice(at, WORD_GROUP).to_pylist()
            joined = " ".join(group)
            found, plain = encode(joined), unicodedata.normalize("NFC", joined).lower().split(" ")
            last = np.cumsum([1 if word.isalpha() else len(PART.findall(word)) for word in plain])
            stops = np.flatnonzero(self.ends_part[found]) + 1
            if len(stops) == last[-1]:
                ids.append(found)
                sizes.append(np.diff(np.concatenate([[0], stops])[last], prepend=0))
            else:  # rare characters that the tokenizer splits in another way
                alone = [encode(word) for word in group]
                ids += alone
                sizes.append(np.array([len(word) for word in alone]))
        self.words = pa.concat_arrays([self.words, words])
        self.ids, self.ends = np.concatenate(ids), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, followed by the end token."""
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)  # as the tokenizer does, but for the names of special tokens
        batch = WordBatch(texts)
        if len(self.words) > CACHED_WORDS:
            self._forget()
        known = pc.index_in(batch.words, value_set=self.words)
        new, place = pc.is_null(known), pc.fill_null(known, 0).to_numpy(zero_copy_only=False).astype(np.int64)
        unknown = batch.words.filter(new)
        place[new.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(unknown))
        self._learn(unknown)
        place = place[batch.indices]
        firsts = self.ends[place]
        own = self.ends[place + 1] - firsts
        stops = np.cumsum(own)
        ids = self.ids[np.repeat(firsts - (stops - own), own) + np.arange(int(stops[-1]) if len(stops) else 0)]
        cuts = np.concatenate([[0], stops])[batch.offsets]
        end = np.array([END_TOKEN], np.uint32)
        return [np.concatenate([ids[a:b], end]) for a, b in zip(cuts[:-1], cuts[1:])]


@functools.lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One tokenizer for all tasks of a Python worker, which so share the words it knows."""
    return WordTokens(path)


class Packer:
    """Places documents into windows of ``length`` tokens.

    A piece is (document key, start in the document, its ids, the document's
    number of tokens).
    """

    def __init__(self, length: int = SEQUENCE_TOKENS):
        self.length = length
        self.levels = np.zeros(length + 1, dtype=np.int64)
        self.open: list[list[list]] = [[] for _ in range(length + 1)]  # windows by fill
        self.full: list[list] = []
        self.tokens = 0

    def add(self, key: object, ids: np.ndarray) -> None:
        """Cut full windows off a document and place what is left."""
        whole = len(ids) - len(ids) % self.length
        for start in range(0, whole, self.length):
            self.full.append([(key, start, ids[start : start + self.length], len(ids))])
        if whole < len(ids):
            self._place((key, whole, ids[whole:], len(ids)))
        self.tokens += len(ids)

    def _place(self, piece: tuple) -> None:
        size = len(piece[2])
        before, after = self.levels[: self.length - size + 1], self.levels[size:]
        # What each move from one level to another adds to the sum of squares.
        change = np.where(before > 0, 2 * (after - before + 1), np.iinfo(np.int64).max)
        if before[-1] > 0:
            change[-1] = 1 - 2 * before[-1]  # a window that gets full no longer counts
        change[0] = 2 * after[0] + 1  # a new window leaves no level
        level = len(change) - 1 - int(np.argmin(change[::-1]))  # of equals, the fullest
        window = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        window.append(piece)
        self._put(window, level + size)

    def _put(self, window: list, fill: int) -> None:
        if fill == self.length:
            self.full.append(window)
        else:
            self.levels[fill] += 1
            self.open[fill].append(window)

    def close(self) -> list[list]:
        """All full windows, after the emptiest open ones were cut up to fill the others' gaps.
        At most one window stays open."""
        partly = [(fill, w) for fill in range(self.length - 1, 0, -1) for w in self.open[fill]]
        self.levels[:] = 0
        self.open = [[] for _ in range(self.length + 1)]
        first, last = 0, len(partly) - 1
        while first < last:
            (fill, window), (left, donor) = partly[first], partly[last]
            key, start, ids, total = donor.pop()
            cut = max(0, len(ids) - (self.length - fill))
            if cut:
                donor.append((key, start, ids[:cut], total))
            window.append((key, start + cut, ids[cut:], total))
            fill, left = fill + len(ids) - cut, left - len(ids) + cut
            partly[first], partly[last] = (fill, window), (left, donor)
            first += fill == self.length
            last -= left == 0
        done = self.full + [window for _, window in partly[:first]]
        self.full, self.tokens = [], 0
        if first == last:
            fill, window = partly[first]
            self._put(window, fill)
        return done

    def remainder(self) -> list[list]:
        """The window still open, if any."""
        return [w for windows in self.open for w in windows]


def _rows(windows: list[list], first: int, key_type: pa.DataType) -> pa.RecordBatch:
    pieces, numbers, offsets = [], [], []
    for number, window in enumerate(windows, first):
        at = 0
        for piece in window:
            pieces.append(piece)
            numbers.append(number)
            offsets.append(at)
            at += len(piece[2])
    columns = {
        "key": pa.array([p[0] for p in pieces], key_type),
        "start": pa.array([p[1] for p in pieces], pa.int64()),
        "length": pa.array([len(p[2]) for p in pieces], pa.int64()),
        "doc_tokens": pa.array([p[3] for p in pieces], pa.int64()),
        "sequence_id": pa.array(numbers, pa.int64()),
        "offset": pa.array(offsets, pa.int64()),
        "tokens": pa.array([p[2].astype("<u4").tobytes() for p in pieces], pa.binary()),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def pack(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id", length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document as token pieces placed in sequences of ``length`` tokens.

    Per piece: ``key``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens`` (with the end token), ``sequence_id``, ``offset`` in the
    sequence, and ``tokens`` (unsigned little-endian 32-bit ids).  Null texts
    count as empty and give their end token.  Repeated rows are packed each,
    and further columns are left out.  ``vocabulary`` is a tokenizer file that
    every executor can read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer, first, kind = word_tokens(vocabulary), Packer(length), TaskContext.get().partitionId() << 36, pa.int64()
        for batch in batches:
            kind = batch.schema.field("key").type
            for part, texts in text_slices(batch, "text"):
                for k, ids in zip(part.column("key").to_pylist(), tokens.encode(texts)):
                    packer.add(k, ids)
                if packer.tokens >= BLOCK_TOKENS:
                    windows = packer.close()
                    yield _rows(windows, first, kind)
                    first += len(windows)
        windows = packer.close() + packer.remainder()
        yield _rows(windows, first, kind)

    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
