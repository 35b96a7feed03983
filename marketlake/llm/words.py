"""Splitting batches of texts into words, with each distinct word handled once.

Word statistics repeat heavily inside a batch of texts, so models that score
words do it on the distinct ones and carry the scores back by position.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once: bounds a Python worker's memory however long the texts are.
SLICE_BYTES = 3 << 20

#: Symbols that stand between words in the joined form (Unicode noncharacters).
PAD, START, END = 0xFDD0, 0xFDD1, 0xFDD2
GAP = 4


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Consecutive parts of ``batch`` with about ``limit`` bytes of text each
    (one row at least), and their texts with nulls read as empty."""
    texts = pc.fill_null(batch.column(column).cast(pa.string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    at, done = 0, 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(at, to - at), texts.slice(at, to - at)
        at, done = to, int(ends[to - 1])


class WordBatch:
    """The words of some texts: ``words`` are the distinct ones, ``indices``
    names the word at each position, and text ``i`` holds the positions from
    ``offsets[i]`` up to ``offsets[i + 1]``."""

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(texts)
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        encoded = lists.flatten().dictionary_encode()
        self.words = encoded.dictionary
        self.indices = encoded.indices.to_numpy(zero_copy_only=False)
        sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        self.offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

    def per_text(self, ufunc: np.ufunc, word_values: np.ndarray, empty: float) -> np.ndarray:
        """``ufunc`` over the values of each text's words; ``empty`` where a text has none."""
        out = np.full((len(self.offsets) - 1, *word_values.shape[1:]), empty, dtype=word_values.dtype)
        full = self.offsets[1:] > self.offsets[:-1]
        if full.any():
            out[full] = ufunc.reduceat(word_values[self.indices], self.offsets[:-1][full], axis=0)
        return out


def joined_symbols(words: pa.Array, symbols: np.ndarray, dropped: int, gap: int = GAP) -> tuple[np.ndarray, np.ndarray]:
    """All ``words`` as one array of symbols, and where each word starts in it.

    ``symbols`` maps every code point to its symbol; those mapped to
    ``dropped`` go.  Each word is wrapped in the start and end symbols and
    followed by ``gap`` pads, so that short windows never span two words.
    """
    between = chr(END) + chr(PAD) * gap + chr(START)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    text = chr(START) + between.join(words.to_pylist()) + between[:-1]
    points = symbols[np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)]
    starts = np.concatenate([[0], np.cumsum(lengths[:-1] + len(between), dtype=np.int64)])
    keep = points != dropped
    return points[keep], np.concatenate([[0], np.cumsum(keep)])[starts]
