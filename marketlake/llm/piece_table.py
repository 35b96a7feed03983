"""Encoding texts as the ids of a SentencePiece vocabulary of the merge type, and back.

Merging always joins the neighbours that form the best piece, so that every
prefix of a word has one last token.  An automaton reports the pieces that end
at each character; the one that can follow the last token of the prefix before
it is the prefix's own last token.  Two tokens can follow each other if merging
the characters of both gives these two again.  Read backwards from the end of
the word, the table of last tokens gives the word's ids, in time proportional
to the word's length.
"""

from __future__ import annotations

import codecs
import functools
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.subwords import KnownWords, SpacedWords, spaced
from marketlake.llm.words import text_slices

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
#: Pairs of tokens whose compatibility a Python worker remembers.
CACHED_PAIRS = 2_000_000
#: Ids turned into text at once, about.
DECODED_IDS = 1 << 19
NEVER = float("-inf")
#: Marks a character that is no piece by itself, in place of a token id.
NO_PIECE = -1

codecs.register_error("replace-each-byte", lambda e: ("�" * (e.end - e.start), e.end))


class Compatible(dict):
    """Whether merging leaves two tokens as they are when they stand side by side, by ``left << 32 | right``."""

    def __init__(self, table: PieceTable):
        self.table = table

    def __missing__(self, pair: int) -> bool:
        if len(self) >= CACHED_PAIRS:
            self.clear()
        names = [self.table.names[pair >> 32], self.table.names[pair & 0xFFFFFFFF]]
        self[pair] = fits = self.table.merged("".join(names)) == names
        return fits


class PieceTable:
    """The pieces of a vocabulary file, for models that change no characters and write unknown ones as bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        self.pieces = {model.id_to_piece(i): i for i in range(size) if not special(i)}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.pieces):
            raise ValueError("pieces that span a line break, or a space after other characters, are not supported")
        self.names = [model.id_to_piece(i) for i in range(size)]
        self.lengths = [len(name) for name in self.names]
        self.scores = {piece: model.get_score(i) for piece, i in self.pieces.items()}
        self.first_byte = model.piece_to_id("<0x00>")
        self.can_follow = Compatible(self)
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            if self.merged(piece) == [piece]:  # others are never the result of merging
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.known = KnownWords(self.encode_words)
        controls = [model.is_control(i) for i in range(size)]
        self.silent = np.array(controls)
        surface = [self._surface(i, controls[i], model.is_unknown(i), model.is_byte(i)) for i in range(size)]
        leading = [s[1:] if self.names[i].startswith(SPACE) else s for i, s in enumerate(surface)]
        self.surfaces = pa.array(surface + leading, pa.binary())  # as read inside a text, then as its first piece

    def _surface(self, i: int, control: bool, unknown: bool, byte: bool) -> bytes:
        if byte:
            return bytes([i - self.first_byte])
        return b"" if control else " ⁇ ".encode() if unknown else self.names[i].replace(SPACE, " ").encode()

    def merged(self, text: str) -> list[str]:
        """``text`` after joining the best-scored neighbours, leftmost first, until none form a piece."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == NEVER:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def encode_word(self, word: str) -> list[int]:
        """The ids of a part of a text that begins with white space."""
        word, can_follow = word.replace(" ", SPACE), self.can_follow
        last = [NO_PIECE] * (len(word) + 1)  # of the prefix that ends before that character
        for end, (size, token) in self.automaton.iter(word):
            if last[end + 1] < 0:
                before = last[end + 1 - size]
                if before < 0 or can_follow[before << 32 | token]:
                    last[end + 1] = token
        ids, at, lengths = [], len(word), self.lengths
        while at:
            token = last[at]
            if token >= 0:
                ids.append(token)
                at -= lengths[token]
            else:
                at -= 1
                ids += [self.first_byte + b for b in reversed(word[at].encode())]
        return ids[::-1]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words, and the number of each word's ids."""
        ids, ends = array("i"), array("q")
        for word in words:
            ids.extend(self.encode_word(word))
            ends.append(len(ids))
        return np.array(ids), np.diff(ends, prepend=0)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        ids, offsets = self.known.ids_of(SpacedWords(spaced(texts)))[0]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that form no character become U+FFFD each."""
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        flat = ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        owner = np.repeat(np.arange(len(ids)), sizes)
        heard = ~self.silent[flat]
        flat, owner = flat[heard], owner[heard]
        flat[np.diff(owner, prepend=-1) != 0] += len(self.names)
        offsets = np.searchsorted(owner, np.arange(len(ids) + 1))
        parts = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), self.surfaces.take(pa.array(flat)))
        joined = pc.binary_join(parts, b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([b.decode("utf-8", "replace-each-byte") for b in joined.to_pylist()], pa.string())


@functools.lru_cache(maxsize=1)
def piece_table(path: str) -> PieceTable:
    """One table for all tasks of a Python worker, which so share the words it knows."""
    return PieceTable(path)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and the token ``ids`` of every whole text, in place, without a shuffle.

    Null and empty texts have no ids.  Repeated rows are encoded each, and
    further columns are left out.  ``vocabulary`` is a model file that every
    executor can read.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(vocabulary)
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("key"), table.encode(texts)], ["key", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", key: str = "doc_id") -> DataFrame:
    """``key``, ``ids`` and the ``text`` that the ids stand for.

    Null and empty lists give empty texts.  Ids outside the vocabulary are an error.
    """
    rows = encoded.select(F.col(key).alias("key"), F.col(ids).cast("array<int>").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(vocabulary)
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column("ids")), 0).to_numpy(zero_copy_only=False)
            nth = np.cumsum(sizes, dtype=np.int64) // DECODED_IDS
            cuts = [*np.flatnonzero(np.diff(nth, prepend=-1)), batch.num_rows]
            for part in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:])):
                texts = table.decode(part.column("ids"))
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("ids"), texts], ["key", "ids", "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids array<int>, text string").withColumnRenamed("key", key)
