"""Document fingerprints as Merkle trees over sections and paragraphs.

A paragraph's digest covers its text, a section's the digests of its
paragraphs, and the root those of the sections.  Equal roots mean equal texts;
where roots differ, ``differences`` follows differing branches down to the
edited paragraphs.  The leaves are short marks, one for each phrase:
``likeness`` follows the branches that differ down to them.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import zip_longest

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.llm.words import text_slices

SECTION_BREAK = re.compile(r"(\n[^\S\n]*\n\s*)")
PHRASE_END = re.compile(r"(?<=[.!?,;:|])\s+|\n")
#: Words in a phrase at most; longer stretches without punctuation are cut.
PHRASE_WORDS = 5
MARK_BYTES = 3


def _digest(parts: list[bytes]) -> bytes:
    return hashlib.blake2b(b"".join(parts), digest_size=16).digest()


@dataclass(slots=True)
class Branch:
    """A section or paragraph: its digest, the number of its phrases, and its paragraphs or the phrases' marks."""

    digest: bytes
    phrases: int
    below: list


@dataclass
class Tree:
    """A text's root digest and its sections."""

    root: bytes
    sections: list[Branch]

    def text(self) -> str:
        """Root and phrase marks as one string."""
        marks = b"".join(mark for section in self.sections for paragraph in section.below for mark in paragraph.below)
        return f"{self.root.hex()}:{base64.b64encode(marks).decode()}"


def _marks(text: str) -> list[bytes]:
    marks = []
    for stretch in PHRASE_END.split(text):
        words = stretch.split()
        for i in range(0, len(words), PHRASE_WORDS):
            phrase = " ".join(words[i : i + PHRASE_WORDS])
            marks.append(xxhash.xxh3_64_digest(phrase.encode("utf-8", "surrogatepass"))[:MARK_BYTES])
    return marks


def _paragraph(text: str) -> Branch:
    marks = _marks(text) if text else []
    return Branch(_digest([text.encode("utf-8", "surrogatepass")]), len(marks), marks)


def build_tree(text: str) -> Tree:
    """The Merkle tree of a whole text.  Section breaks count with the section before them."""
    pieces = SECTION_BREAK.split(text)
    sections = []
    for i in range(0, len(pieces), 2):
        paragraphs = [_paragraph(p) for p in "".join(pieces[i : i + 2]).split("\n")]
        sections.append(Branch(_digest([p.digest for p in paragraphs]), sum(p.phrases for p in paragraphs), paragraphs))
    return Tree(_digest([len(s.below).to_bytes(8, "big") + s.digest for s in sections]), sections)


#: The same, for texts that are compared with both of their neighbours.
tree = lru_cache(maxsize=2)(build_tree)


def differences(a: Tree, b: Tree) -> list[tuple[int, int]]:
    """Section and paragraph numbers at which two trees differ; equal branches are not entered."""
    if a.root == b.root:
        return []
    found = []
    nothing = Branch(b"", 0, [])
    for i, (left, right) in enumerate(zip_longest(a.sections, b.sections, fillvalue=nothing)):
        if left.digest != right.digest:
            pairs = enumerate(zip_longest(left.below, right.below, fillvalue=nothing))
            found += [(i, j) for j, (own, other) in pairs if own.digest != other.digest]
    return found


def _without_equal(a: list[Branch], b: list[Branch]) -> tuple[list, list, int]:
    """What lies below the branches that have no equal on the other side, and the number of phrases below those that have one."""
    equal = Counter(n.digest for n in a) & Counter(n.digest for n in b)
    apart, phrases = [], 0
    for branches in (a, b):
        left, below = equal.copy(), []
        for branch in branches:
            if left[branch.digest]:
                left[branch.digest] -= 1
                phrases += branch.phrases
            else:
                below += branch.below
        apart.append(below)
    return *apart, phrases // 2


def likeness(a: Tree, b: Tree) -> float:
    """Share of phrases that two texts have in common, from 0 to 1; 1 for equal roots.

    Equal sections and then equal paragraphs are set aside, wherever they
    stand; only what is left is compared phrase by phrase.
    """
    if a.root == b.root:
        return 1.0
    left, right, in_sections = _without_equal(a.sections, b.sections)
    left, right, in_paragraphs = _without_equal(left, right)
    common = in_sections + in_paragraphs + (Counter(left) & Counter(right)).total()
    total = sum(section.phrases for section in (*a.sections, *b.sections))
    return 2 * common / total if total else 0.0


def compare_with_next(
    docs: DataFrame, compare: Callable[[str, str], tuple], columns: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key`` and what ``compare`` makes of each row's text and that of the next row in key order.

    ``columns`` names the results of ``compare`` and their types.

    The last row is followed by the first.  Null keys come first, rows with
    equal keys follow each other by text, and null texts count as empty.  Rows
    are dealt to tasks by ranges of keys; each range also gets the first row
    of the next one.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(F.col(key).alias("key"), place.alias("place"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    shares = F.lit([i / parts for i in range(parts)])
    cuts = rows.agg(F.min("place"), F.percentile_approx("place", shares, max(10000, 20 * parts))).first()
    firsts = sorted({cuts[0], *cuts[1]}) if cuts[0] is not None else [0]
    own = F.size(F.filter(F.lit(firsts).cast("array<long>"), lambda first: first <= F.col("place"))) - 1
    starts_range = F.array_contains(F.lit(firsts).cast("array<long>"), F.col("place"))
    before = F.when(F.col("part") > 0, F.col("part") - 1).otherwise(len(firsts) - 1)
    both = F.array(F.struct("part", F.lit(False).alias("guest")), F.struct(before.alias("part"), F.lit(True).alias("guest")))
    alone = F.array(F.struct("part", F.lit(False).alias("guest")))
    dealt = rows.withColumn("part", own).select("key", "place", "text", F.explode(F.when(starts_range, both).otherwise(alone)).alias("seat"))
    ordered = dealt.select("key", "place", "text", "seat.part", "seat.guest").repartitionById(max(parts, len(firsts)), F.col("part"))
    ordered = ordered.sortWithinPartitions("guest", "place", "text")

    kind = docs.schema[key].dataType.simpleString()
    schema = to_arrow_schema(StructType.fromDDL(f"key {kind}, {columns}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the row that waits for the next one
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                out = []
                for k, guest, following in zip(part.column("key").to_pylist(), part.column("guest").to_pylist(), texts.to_pylist()):
                    if held:
                        out.append((held[0], *compare(held[1], following)))
                    held = None if guest else (k, following)
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    return ordered.select("key", "text", "guest").mapInArrow(run, f"key {kind}, {columns}").withColumnRenamed("key", key)
