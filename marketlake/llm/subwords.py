"""Splitting texts where subword tokenizers split them anyway, so that each distinct word is tokenized once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words whose tokens a Python worker remembers, about.
CACHED_WORDS = 300_000
#: Last bytes of the white space beyond ASCII, and of the mark that stands for a space in tokenizer files.
WHITE_2 = [0xC285, 0xC2A0]
WHITE_3 = [0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080, 0xE29681]


def spaced(texts: pa.Array) -> pa.Array:
    """Each text with a space before it; empty texts stay empty."""
    return pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(" ", texts, ""))


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where in UTF-8 ``data`` a space or line break follows a character that is not white: no token spans such a place."""
    at = np.flatnonzero((data == 0x20) | (data == 0x0A))
    at = at[at > 0]
    before = data[at - 1].astype(np.int32)
    two = before | data[np.maximum(at - 2, 0)].astype(np.int32) << 8
    three = two | data[np.maximum(at - 3, 0)].astype(np.int32) << 16
    return at[(before > 0x20) & ~np.isin(two, WHITE_2) & ~np.isin(three, WHITE_3)]


class SpacedWords:
    """The words of texts that begin with a space, each with the white space before it.

    ``words`` are the distinct ones, ``indices`` names the word at each place,
    and text ``i`` holds the places from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array):
        lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "")
        data = joined.buffers()[2]
        bytes_ = np.frombuffer(data, dtype=np.uint8)[: ends[-1]] if len(ends) and ends[-1] else np.zeros(0, np.uint8)
        own = (ends - lengths)[lengths > 0]
        cuts = np.union1d(word_starts(bytes_), own)
        stops = np.append(cuts, len(bytes_)).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), len(cuts), [None, pa.py_buffer(stops), data])
        encoded = words.dictionary_encode()
        self.words, self.indices = encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False)
        self.offsets = np.searchsorted(cuts, np.concatenate([[0], ends]))


class KnownWords:
    """Token ids of one or more tokenizers, computed once for each distinct word.

    A tokenizer gives the ids of some words, one word after another, and how many each has.
    """

    def __init__(self, *tokenizers: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = CACHED_WORDS):
        self.tokenizers, self.limit = tokenizers, limit
        self._forget()

    def _forget(self) -> None:
        """Start with no known words; word ``i`` has the ids from ``ends[i]`` up to ``ends[i + 1]``, for each tokenizer."""
        self.places: dict[str, int] = {}
        self.known = [(np.zeros(0, np.int32), np.zeros(1, np.int64)) for _ in self.tokenizers]

    def ids_of(self, batch: SpacedWords) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer, all token ids of the texts in order, and the place in them where each text starts and ends."""
        if len(self.places) > self.limit:
            self._forget()
        words = batch.words.to_pylist()
        unknown = [word for word in words if word not in self.places]
        if unknown:
            self.places.update(zip(unknown, range(len(self.places), len(self.places) + len(unknown))))
            for i, (tokenize, (ids, ends)) in enumerate(zip(self.tokenizers, self.known)):
                new, sizes = tokenize(unknown)
                self.known[i] = np.concatenate([ids, new]), np.concatenate([ends, ends[-1] + np.cumsum(sizes)])
        place = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))[batch.indices]
        out = []
        for ids, ends in self.known:
            firsts = ends[place]
            sizes = ends[place + 1] - firsts
            stops = np.concatenate([[0], np.cumsum(sizes)])
            out.append((ids[np.repeat(firsts - stops[:-1], sizes) + np.arange(stops[-1])], stops[batch.offsets]))
        return out
