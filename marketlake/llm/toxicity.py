"""Toxic text, found by a subsequence string kernel.

Insults are often disguised with extra or separated characters.  The kernel
compares two words by the letter triples they share in order, where letters
may lie apart: a triple spread over ``s`` letters weighs ``DECAY ** s``.  A
support vector machine on Nystroem landmarks learns from sentences and texts
that carry only one label as a whole, so its training words are witnesses:
words that occur in toxic texts far more often than chance allows, and the same
words with letters put in between.  A text is as toxic as its few most toxic
words, wherever they stand; the more words it has, the more they must say, as
long texts hold more words that look like insults by chance.

As the classifier is linear in the landmarks and the kernel is a sum over
triples, the fitted model folds into one weight per triple, which makes
scoring every word of a large corpus cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import some_rows
from marketlake.llm.words import END, PAD, START, WordBatch, joined_symbols, text_slices

#: Labelled texts per class that a model is fitted on, about, at most.
TRAIN_ROWS = 2500
LANDMARKS = 240
DECAY = 0.75
#: Distances of the second and third letter of a triple from its first.
SPREAD = 6
TRIPLES = [(i, j) for j in range(2, SPREAD + 1) for i in range(1, j)]
#: For each telling word, the model also learns this many forms with one letter put in, and as many with two.
FORMS = 6
#: The most toxic words that decide about a text.
TOP_WORDS = 3
#: The share of clean texts that may score 0.7 or more.
FALSE_ALARMS = 0.015
#: Digits that stand in for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}
DROPPED = 255
#: Lengths of the stems by which inflected words are known.
STEMS = range(3, 13)
#: Min-hashes of a text, and the share of them that copies have in common.
HASHES = 64
COPY_LIKENESS = 0.8
_symbols: np.ndarray | None = None


def letter_symbols() -> np.ndarray:
    """Code point to one of 64 symbols: a-z have their own, other letters share the rest."""
    global _symbols
    if _symbols is None:
        table = np.full(0x110000, DROPPED, dtype=np.uint8)
        for point in range(0x110000):
            char = chr(point)
            char = LOOKALIKES.get(char, char)
            if char.isalpha():
                low = ord(char.lower()[0])
                table[point] = low - 94 if 97 <= low <= 122 else 29 + low % 35
        table[[PAD, START, END]] = 0, 1, 2
        _symbols = table
    return _symbols


def _length_norms(longest: int) -> np.ndarray:
    n = np.arange(longest + 1)
    return np.sqrt(np.maximum(sum(DECAY ** (2 * j) * np.maximum(n - j, 0) for _, j in TRIPLES), 1e-9))


class Letters:
    """Words as symbols, ready to be compared with triple weights."""

    def __init__(self, words: pa.Array):
        points, self.starts = joined_symbols(words, letter_symbols(), DROPPED, SPREAD)
        self.points = np.concatenate([points, np.zeros(SPREAD, np.uint8)]).astype(np.int32)
        ends = np.append(self.starts[1:], len(points))
        sizes = np.add.reduceat((points != 0).astype(np.int64), self.starts) if len(points) else ends
        self.norms = _length_norms(int(sizes.max(initial=0)))[sizes]

    def codes(self, i: int, j: int) -> np.ndarray:
        """The triple that starts at each symbol; 0 where it leaves the word."""
        p, n = self.points, len(self.points) - SPREAD
        a, b, c = p[:n], p[i : n + i], p[j : n + j]
        return np.where((a > 0) & (c > 0), (a << 12) | (b << 6) | c, 0)

    def respond(self, weights: np.ndarray) -> np.ndarray:
        """Each word's normalised sum of triple weights."""
        total = np.zeros(len(self.points) - SPREAD, dtype=np.float32)
        for i, j in TRIPLES:
            total += np.float32(DECAY**j) * weights[self.codes(i, j)]
        return np.add.reduceat(total, self.starts) / self.norms

    def triples(self) -> tuple[np.ndarray, np.ndarray]:
        """The kernel's features: the distinct triples, and each word's weight on them."""
        codes = np.stack([self.codes(i, j) for i, j in TRIPLES])
        distinct, places = np.unique(codes, return_inverse=True)
        owners = np.repeat(np.arange(len(self.starts)), np.diff(np.append(self.starts, codes.shape[1])))
        out = np.zeros((len(self.starts), len(distinct)), dtype=np.float32)
        for row, (_, j) in zip(places.reshape(codes.shape), TRIPLES):
            np.add.at(out, (owners, row), np.float32(DECAY**j))
        out[:, distinct == 0] = 0
        return distinct, out / self.norms[:, None].astype(np.float32)


def spaced_out(batch: WordBatch) -> list[tuple[int, str]]:
    """Runs of three or more single letters, as in ``b a d``, each with its text's number."""
    single = (pc.utf8_length(batch.words).to_numpy(zero_copy_only=False) == 1)[batch.indices]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], single.astype(np.int8), [0]])))
    runs = [(a, b) for a, b in edges.reshape(-1, 2) if b - a >= 3]
    owners = np.searchsorted(batch.offsets, [a for a, _ in runs], side="right") - 1
    return [(int(t), "".join(batch.words[int(k)].as_py() for k in batch.indices[a:b])) for t, (a, b) in zip(owners, runs)]


def text_features(batch: WordBatch, responses: np.ndarray, runs: list[tuple[int, float]] = []) -> np.ndarray:
    """Of each text: its strongest distinct word responses, the logarithm of its number of words, and a one.

    ``runs`` holds responses of words written letter by letter, each with its text's number.
    """
    sizes = np.diff(batch.offsets)
    top = np.full((len(sizes), TOP_WORDS), -1.0)
    full, own = np.flatnonzero(sizes), responses[batch.indices]
    for k in range(TOP_WORDS if len(full) else 0):
        top[full, k] = np.maximum.reduceat(own, batch.offsets[full])
        own[own == np.repeat(top[:, k], sizes)] = -1.0
    for text, response in runs:
        top[text] = np.sort([*top[text], response])[:0:-1]
    return np.column_stack([top, np.log1p(sizes), np.ones(len(sizes))])


@dataclass
class ToxicityModel:
    """Triple weights, and the weights of a text's features."""

    weights: np.ndarray
    text_weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """How toxic each text is, from 0 to 1."""
        batch = WordBatch(texts)
        runs = spaced_out(batch)
        found = Letters(pa.array([w for _, w in runs])).respond(self.weights) if runs else []
        words = Letters(batch.words).respond(self.weights) if len(batch.words) else np.zeros(0)
        response = text_features(batch, words.astype(float), [(t, r) for (t, _), r in zip(runs, found)]) @ self.text_weights
        return 1 / (1 + np.exp(-np.clip(response, -30, 30)))


def _svm(features: np.ndarray, signs: np.ndarray, weights: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        inside = signs * (x @ w) < 1
        xi, ci = x[inside], weights[inside]
        new = np.linalg.solve((xi.T * ci) @ xi + ridge * np.eye(x.shape[1]), xi.T @ (ci * signs[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(features: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression in which both classes count alike."""
    share, w = truth.mean(), np.zeros(features.shape[1])
    cost = np.where(truth, 0.5 / share, 0.5 / (1 - share))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        hessian = (features.T * (cost * p * (1 - p))) @ features + 1e-2 * np.eye(len(w))
        w += np.linalg.solve(hessian, features.T @ (cost * (truth - p)) - 1e-2 * w)
    return w


def disguised(words: list[str], letters: int, rng: np.random.Generator) -> list[str]:
    """The words with some random letters put in between their own."""
    out = []
    for word in words:
        for _ in range(letters):
            at = int(rng.integers(1, max(2, len(word))))
            word = word[:at] + chr(97 + int(rng.integers(26))) + word[at:]
        out.append(word)
    return out


def distinct_texts(batch: WordBatch, word: np.ndarray, size: int) -> np.ndarray:
    """Which texts count as evidence: the first of each group of copies, as told by many min-hashes of their words."""
    rng = np.random.default_rng(7)
    filled = np.flatnonzero(np.diff(batch.offsets))
    marks = np.stack([np.minimum.reduceat(rng.permutation(size)[word], batch.offsets[filled]) for _ in range(HASHES)], axis=1)
    kept: list[int] = []
    own = np.empty_like(marks)
    for row, mark in enumerate(marks):
        if not ((own[: len(kept)] == mark).mean(axis=1) >= COPY_LIKENESS).any():
            own[len(kept)] = mark
            kept.append(row)
    out = np.zeros(len(batch.offsets) - 1, bool)
    out[filled[kept]] = True
    return out


def _witnesses(batch: WordBatch, toxic: np.ndarray, spare: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words in lower-case letters, each word's place among them, which mark toxic texts, and which clean texts hold that are not spared.

    A word marks toxic texts if they hold it, or longer words with its first
    letters, far more often than chance allows.  Inflected forms that are rare
    by themselves are thus known by their common stem.
    """
    plain = pc.replace_substring_regex(pc.utf8_lower(batch.words), r"[^\pL\pN@]+", "").dictionary_encode()
    place = plain.indices.to_numpy(zero_copy_only=False)
    word = place[batch.indices]
    text = np.repeat(np.arange(len(toxic)), np.diff(batch.offsets))
    size = len(plain.dictionary)
    first = distinct_texts(batch, word, size)
    pairs = np.unique(text[first[text]] * size + word[first[text]])
    text, word = pairs // size, pairs % size
    share = np.clip(toxic[first].mean(), 1e-3, 1 - 1e-3)
    lengths = pc.utf8_length(plain.dictionary).to_numpy(zero_copy_only=False)

    def telling(feature: np.ndarray) -> np.ndarray:
        """Which words have a telling feature, given each word's feature or -1."""
        has = feature[word] >= 0
        found = np.unique(text[has] * size + feature[word[has]])
        is_toxic = toxic[found // size]
        a = np.bincount(found[is_toxic] % size, minlength=size).astype(float)
        b = np.bincount(found[~is_toxic] % size, minlength=size).astype(float)
        rate = a / np.maximum(a + b, 1)
        gain = a * np.log(np.maximum(rate, 1e-9) / share) + b * np.log(np.maximum(1 - rate, 1e-9) / (1 - share))
        common = a + b >= 4
        return (feature >= 0) & (common & (rate > 0.8) & (gain > np.log(max(common.sum(), 1)) + 1))[feature]

    marks = telling(np.where(lengths >= 3, np.arange(size), -1))
    for length in STEMS:
        stems = pc.utf8_slice_codeunits(plain.dictionary, 0, length).dictionary_encode().indices.to_numpy(zero_copy_only=False)
        marks |= telling(np.where(lengths > length, stems, -1))
    return plain.dictionary, place, marks, np.bincount(word[~(toxic | spare)[text]], minlength=size) > 0


def fit(texts: pa.Array, toxic: np.ndarray) -> ToxicityModel:
    """A model of labelled texts.  Without any word that tells the classes apart it scores every text near 0."""
    texts, toxic = pc.fill_null(texts.cast(pa.string()), ""), np.asarray(toxic, dtype=bool)
    none = ToxicityModel(np.zeros(1 << 18, np.float32), np.array([0.0] * (TOP_WORDS + 1) + [-5.0]))
    if not toxic.any() or toxic.all():
        return none
    batch = WordBatch(texts)
    spare = np.zeros(len(toxic), dtype=bool)  # clean texts that set the limit, and so must be new to the words' model
    spare[np.flatnonzero(~toxic)[::3]] = True
    words, place, marks, clean = _witnesses(batch, toxic, spare)
    if not marks.any():
        return none
    rng = np.random.default_rng(11)
    good, others = np.flatnonzero(marks), np.flatnonzero(clean & ~marks)
    others = others if len(others) else np.flatnonzero(~marks)[:1]
    telling = words.take(pa.array(good)).to_pylist()
    forms = Letters(pa.array([word for letters in (1, 2) for _ in range(FORMS) for word in disguised(telling, letters, rng)]))
    every = Letters(words)
    bad = rng.choice(others, min(len(others), 3000), replace=False)
    chosen = np.concatenate([rng.permutation(good)[: LANDMARKS // 2], bad[: LANDMARKS // 2]])
    near = Letters(words.take(pa.array(chosen)))
    triples, marks_of = near.triples()

    def kernel(own: Letters) -> np.ndarray:
        """Likeness of words to each landmark."""
        out, table = np.zeros((len(own.starts), len(chosen))), np.zeros(1 << 18, np.float32)
        for k, row in enumerate(marks_of):
            table[triples] = row
            out[:, k] = own.respond(table)
        return out

    values, vectors = np.linalg.eigh(kernel(near))
    kept = values > 1e-4 * values.max()
    whiten = vectors[:, kept] / np.sqrt(values[kept])
    described = lambda rows: kernel(Letters(words.take(pa.array(rows)))) @ whiten
    features = np.vstack([kernel(forms) @ whiten, described(good), described(bad)])
    n_insults = len(features) - len(bad)
    for _ in range(8):  # each turn adds the clean words that the last model took for insults
        signs = np.where(np.arange(len(features)) < n_insults, 1.0, -1.0)
        w = _svm(features, signs, np.where(signs > 0, len(bad) / n_insults / 16 + 1, 1.0))
        weights = np.zeros(1 << 18, np.float32)
        weights[triples] = (whiten @ w[:-1]) @ marks_of
        found = every.respond(weights)
        hard = np.setdiff1d(others[np.argsort(-found[others])[:800]], bad)
        if not len(hard):
            break
        bad, features = np.concatenate([bad, hard]), np.vstack([features, described(hard)])
    seen = [text_features(batch, found[place].astype(float))]
    for insults in np.split(forms.respond(weights), 2 * FORMS)[::FORMS]:  # once more with a letter put into every insult, and with two
        found[good] = insults
        seen.append(text_features(batch, found[place].astype(float))[toxic])
    clean_ones, toxic_ones = seen[0][spare], np.vstack([seen[0][toxic], *seen[1:]])
    text_weights = _logistic(np.vstack([toxic_ones, clean_ones]), np.arange(len(toxic_ones) + len(clean_ones)) < len(toxic_ones))
    # A score of 0.7 lies above all clean texts but a few, and halfway to the toxic ones if these are well apart.
    limit, others = np.quantile(clean_ones @ text_weights, 1 - FALSE_ALARMS), np.quantile(toxic_ones @ text_weights, 0.05)
    text_weights[-1] += np.log(0.7 / 0.3) - max(limit, (limit + others) / 2)
    return ToxicityModel(weights, text_weights)


def train(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", rows: int = TRAIN_ROWS
) -> ToxicityModel:
    """Fit on about ``rows`` labelled texts of each class, at most.

    ``labels`` has ``key`` and ``label`` (1 for toxic).  Labels that are null or
    without a text take no part.  Only the chosen keys are sent to the texts.
    """
    sides = [some_rows(labels.where(F.col(label) == side).select(key, F.lit(side == 1).alias("toxic")), key, rows) for side in (1, 0)]
    chosen = F.broadcast(sides[0].union(sides[1]))
    sample = docs.select(key, F.col(text).cast("string").alias("text")).join(chosen, key)
    table = sample.select("text", "toxic").toArrow().combine_chunks()
    texts = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    return fit(texts, table["toxic"].to_numpy())


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and the toxicity ``score`` (0 to 1) of every whole text, in place, without a shuffle.

    Null and empty texts are scored as texts without letters; repeated rows
    are scored each; further columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(shared.value.scores(texts))], ["key", "score"])

    scored = rows.mapInArrow(run, f"key {docs.schema[key].dataType.simpleString()}, score double")
    return scored.select(F.col("key").alias(key), "score")
