"""Language of a text from averaged subword embeddings.

Every word is cut into runs of one to four letters, each hashed to one of
``BUCKETS`` small vectors.  A text is the average of its vectors, and a linear
softmax names its language.  Vectors and softmax are trained together by
stochastic gradient descent on labelled texts and on short passages of them.
The confidence is scaled on texts kept out of the training, and a text that is
less sure than nearly all of those is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.llm.storage import some_of_each
from marketlake.llm.words import GAP, PAD, START, WordBatch, joined_symbols, text_slices

#: Labelled texts that a model is fitted on, about, at most.
TRAIN_ROWS = 3000
#: Texts that every language gets of these, at least, if it has them; many languages raise the total.
LANGUAGE_ROWS = 100
BUCKETS = 1 << 13
DIMENSIONS = 12
RUNS = (1, 2, 3, 4)
#: Share of the texts kept out of the training that may be less sure than an accepted text.
REJECTED_SHARE = 0.001
UNKNOWN = "und"
DROPPED = 0xFFFFFFFF
_symbols: np.ndarray | None = None


def letter_symbols() -> np.ndarray:
    """Code point to that of its lower-case letter; everything but letters is dropped."""
    global _symbols
    if _symbols is None:
        table = np.full(0x110000, DROPPED, dtype=np.uint32)
        for point in range(0x110000):
            char = chr(point)
            if char.isalpha():
                table[point] = ord(char.lower()[0])
        table[PAD] = 0
        table[START : START + 2] = START, START + 1
        _symbols = table
    return _symbols


def subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each letter run, and where each word's runs start; bucket 0 is for none."""
    points, starts = joined_symbols(words, letter_symbols(), DROPPED)
    n = len(points)
    padded = np.concatenate([points, np.zeros(max(RUNS), np.uint32)])
    out = np.zeros((n, len(RUNS)), dtype=np.int32)
    value = np.zeros(n, dtype=np.uint32)
    for k, length in enumerate(RUNS):
        last = padded[length - 1 : n + length - 1]
        value = (value ^ last) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        bucket = 1 + (value + np.uint32(length)) % np.uint32(BUCKETS - 1)
        out[:, k] = np.where((points != 0) & (last != 0), bucket, 0)
    return out, starts


@dataclass
class LanguageModel:
    """``table`` holds each bucket's part of every language's logit; ``letters`` marks the buckets of known letters."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    scale: float
    least: float
    letters: np.ndarray

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A row of logits for each text, whether it has a letter, and whether most of its letters are known."""
        batch = WordBatch(texts)
        sums = np.zeros((len(batch.words), len(self.languages) + 3), dtype=np.float32)
        if len(batch.words):
            buckets, starts = subwords(batch.words)
            table = np.column_stack([self.table, np.ones(BUCKETS), np.zeros((BUCKETS, 2))]).astype(np.float32)
            table[0] = 0
            for k in range(buckets.shape[1]):
                sums += np.add.reduceat(table[buckets[:, k]], starts, axis=0)
            single = buckets[:, 0]
            sums[:, -2] = np.add.reduceat(np.where(self.letters[single], 1, np.where(single > 0, -1, 0)), starts) - 2  # less the markers
            # More than the two markers and the pads: the word has a letter.
            sums[:, -1] = np.diff(np.append(starts, len(buckets))) > 2 + GAP
        total = batch.per_text(np.add, sums, 0.0)
        return total[:, :-3] / np.maximum(total[:, -3:-2], 1) + self.bias, total[:, -1] > 0, total[:, -2] > 0

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, confidence and acceptance of each text; nulls count as empty."""
        logits, known, familiar = self.logits(pc.fill_null(texts.cast(pa.string()), ""))
        if not self.languages:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts), bool)
        p = _softmax(logits * self.scale)
        best = p.argmax(axis=1)
        sure = np.where(known, p[np.arange(len(p)), best], 0.0)
        names = np.where(known, np.array(self.languages, dtype=object)[best], UNKNOWN)
        return names, sure, known & familiar & (sure >= self.least)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(texts: pa.Array, languages: np.ndarray, steps: int = 1200, size: int = 48) -> LanguageModel:
    """A model of labelled texts; without any, every text is unknown."""
    names, labels = np.unique(np.asarray(languages, dtype=str), return_inverse=True)
    rng = np.random.default_rng(5)
    batch = WordBatch(pc.fill_null(texts.cast(pa.string()), ""))
    if not len(names) or not len(batch.words):
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0, np.zeros(BUCKETS, bool))
    buckets, starts = subwords(batch.words)
    ends = np.append(starts[1:], len(buckets))
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    output, bias = np.zeros((DIMENSIONS, len(names))), np.zeros(len(names))
    filled = np.flatnonzero(np.diff(batch.offsets))
    held = rng.random(len(filled)) < 0.2
    held[np.unique(labels[filled], return_index=True)[1]] = False  # every language is learned
    learn, calibrate = (filled[~held], filled[held]) if 0 < held.sum() < len(filled) else (filled, filled)
    by_label = [learn[labels[learn] == k] for k in range(len(names)) if (labels[learn] == k).any()]
    seen = np.zeros(BUCKETS, dtype=bool)
    for step in range(steps):
        rate = 1 - step / steps
        chosen = np.array([rng.choice(by_label[rng.integers(len(by_label))]) for _ in range(size)])
        rows = np.zeros((size, BUCKETS))
        for r, t in enumerate(chosen):  # a passage of one to sixty words from anywhere in the text
            a, b = batch.offsets[t], batch.offsets[t + 1]
            length = int(min(b - a, rng.integers(1, 61)))
            a += rng.integers(0, b - a - length + 1)
            found = np.concatenate([buckets[starts[w] : ends[w]].ravel() for w in batch.indices[a : a + length]])
            np.add.at(rows[r], found[found > 0], 1.0)
        rows /= np.maximum(rows.sum(axis=1, keepdims=True), 1)
        used = np.flatnonzero(rows.any(axis=0))
        seen[used] = True
        rows = rows[:, used]
        mean = rows @ vectors[used]
        error = _softmax(mean @ output + bias)
        error[np.arange(size), labels[chosen]] -= 1
        back = error @ output.T
        output -= rate * 2.0 * mean.T @ error / size
        bias -= rate * 0.1 * error.mean(axis=0)
        vectors[used] -= rate * 40.0 * rows.T @ back / size
    vectors[~seen] = 0  # letters of other languages say nothing, so that such texts stay unsure
    model = LanguageModel(list(map(str, names)), vectors @ output, bias, 1.0, 0.0, np.isin(np.arange(BUCKETS), buckets[:, 0]) & (np.arange(BUCKETS) > 0))
    logits, known, _ = model.logits(pc.fill_null(texts.take(pa.array(calibrate)).cast(pa.string()), ""))
    if known.any():
        own, truth = logits[known], labels[calibrate][known]
        scales = np.geomspace(0.1, 30, 40)
        loss = [-np.log(np.maximum(_softmax(own * s)[np.arange(len(own)), truth], 1e-9)).mean() for s in scales]
        model.scale = float(scales[int(np.argmin(loss))])
        model.least = float(min(np.quantile(_softmax(own * model.scale).max(axis=1), REJECTED_SHARE), 0.5))
    return model


def train(labelled: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id", rows: int = TRAIN_ROWS) -> LanguageModel:
    """Fit on about ``rows`` texts with a non-null label, spread evenly over the labels so that rare ones are learned too."""
    sample = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    sample = some_of_each(sample, key, label, rows, LANGUAGE_ROWS).select(F.col(text).cast("string").alias("text"), F.col(label).cast("string").alias("lang"))
    table = sample.toArrow().combine_chunks()
    texts = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    return fit(texts, np.array(table["lang"].to_pylist(), dtype=str))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_accepted``.

    The whole text counts.  Null texts and texts without letters are ``und``,
    with score 0, and never accepted.  All other columns pass through; those
    named like the new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = {"lang_pred": "string", "lang_score": "double", "lang_accepted": "boolean"}
    kept = docs.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, text):
                names, sure, accepted = shared.value.predict(texts)
                new = [pa.array(names, pa.string()), pa.array(sure, pa.float64()), pa.array(accepted, pa.bool_())]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *added])

    schema = StructType(list(kept.schema.fields))
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return kept.mapInArrow(run, schema)
