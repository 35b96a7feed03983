"""Secrets in texts: known forms, and random-looking strings found by Markov models.

Passwords in assignments, access keys and long hexadecimal strings have known
forms.  Other keys are only noticeable because they look random.  Two
character models, one of random strings and one of ordinary identifiers, give
the probability of each character after the one before it.  A string with a
stretch whose log-likelihood ratio is high enough holds random characters, also
behind a readable name.

Everything runs in Spark's own functions.  Positions count code points.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import some_rows

#: Names, signs and values of assignments; the value is group 2.
ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"
#: Strings that the Markov models judge; an equals sign ends a name or pads a key.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}={0,2}"
VALUE_LENGTH = 8
KINDS = ("assign", "access", "hex", "random")
#: Log-likelihood ratio per character from which a stretch counts as random.
RATIO = 0.8
#: What the ratios of a stretch must come to beyond that: random strings of 12 characters nearly always do.
EVIDENCE = 6.0
#: The most that one pair of characters may add to or take from the ratio.
MOST = 3.0
#: Texts whose words stand for ordinary identifiers in training, about, at most.
TRAIN_TEXTS = 500
TRAIN_STRINGS = 6000
#: Words in a made-up name.
NAME_WORDS = 4
#: Words that names in programs are often made of.
PROGRAM_WORDS = (
    "abstract access account action adapter address algorithm array async attribute base batch binary block boolean buffer builder byte cache "
    "callback channel char class client collection column command common component config connection constant container context controller "
    "convert create current data database date debug decode default delete descriptor dialog directory document download element encode "
    "error event exception execute export factory field file filter flag format frame function generate get group handler hash header helper "
    "http image implementation import index info input instance integer interface internal invalid item java javascript json key kubernetes label "
    "language layout length library limit linux list listener local lock log manager map matrix max memory message metadata method min mock "
    "module mutex name native network node null number object operation option order output package page parameter parser password path pixel "
    "plugin pointer policy process project property protocol proxy public python query queue quick random range reader record reference "
    "registry remote repository request resource response result root schema scope script search security sequence server service session "
    "size socket source stack standard state static status stream string struct sub switch sync system table target task template test text "
    "thread token type unique update upload url user utf8 util value variable vector version view void web widget window worker wrapper writer xml yaml zip"
).split()
SPAN = "array<struct<start:int,kind:int,stop:int>>"


def _spans(text: Column, pattern: str, kind: int, keep: Column | None = None) -> Column:
    """Where ``pattern`` matches, leftmost first and without overlap.

    The pieces between the matches give the positions.  ``keep`` is a function
    of a match that tells whether it counts.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.lit([]).cast(SPAN).alias("found"))

    def step(state: Column, pair: Column) -> Column:
        at = state["at"] + pair["gap"]  # the last piece has no match after it
        stop = at + F.length(pair["hit"])
        span = F.array(F.struct(at.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop")))
        counts = pair["hit"].isNotNull() & (keep(pair["hit"]) if keep else F.lit(True))
        found = F.when(counts, F.concat(state["found"], span)).otherwise(state["found"])
        return F.struct(stop.alias("at"), found.alias("found"))

    pairs = F.zip_with(gaps, hits, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step)["found"]).otherwise(F.lit([]).cast(SPAN))


def labelled_strings(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``string`` and ``is_random``: generated keys of common alphabets, and ordinary identifiers.

    Identifiers are the words of some texts, by themselves and put together
    as in names of programs, constants, paths and numbered files.
    """
    spark = docs.sparkSession
    digest = F.sha2(F.col("id").cast("string"), 256)
    forms = F.array(digest, F.base64(F.unhex(digest)), F.upper(F.substring(F.translate(F.base64(F.unhex(digest)), "+/=", ""), 1, 24)))
    keys = spark.range(TRAIN_STRINGS).select(F.explode(forms).alias("string"), F.lit(True).alias("is_random"))
    some = some_rows(docs, key, TRAIN_TEXTS).select(F.col(text).cast("string").alias("text"))
    words = some.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]{3,}"), F.lit(0))).alias("string"))
    plain = some.select(F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9])[A-Za-z]{2,}(?![A-Za-z0-9])"), F.lit(0)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(NAME_WORDS))
    names = plain.select(F.explode(F.transform(starts, lambda at: F.slice("words", at, F.lit(NAME_WORDS)))).alias("w")).where(F.size("w") == NAME_WORDS)
    drawn = [F.get(F.lit(PROGRAM_WORDS), F.pmod(F.xxhash64("id", F.lit(i)), F.lit(len(PROGRAM_WORDS))).cast("int")) for i in range(NAME_WORDS)]
    names = names.union(spark.range(TRAIN_STRINGS).select(F.array(*drawn)))
    titled = F.transform("w", F.initcap)
    acronym = F.concat(F.lower(F.get("w", F.lit(0))), F.upper(F.substring(F.get("w", F.lit(1)), 1, 4)), F.array_join(F.slice(titled, 3, NAME_WORDS), ""))
    day = F.date_add(F.lit("2000-01-01").cast("date"), F.pmod(F.hash("w"), F.lit(9999)))
    number = F.substring(F.abs(F.xxhash64("w")).cast("string"), 1, 16)
    dated = F.concat_ws("-", F.lower(F.get("w", F.lit(0))), day.cast("string"), number)
    joined = F.array(dated, F.array_join(titled, ""), acronym, F.upper(F.array_join("w", "_")), F.concat_ws("/", F.lower(F.array_join("w", "/")), F.array_join(titled, "")))
    return keys.union(words.select("string", F.lit(False))).union(names.select(F.explode(joined), F.lit(False)))


def _codes(string: Column) -> Column:
    """The codes of an ASCII string's characters, in time that grows with its length."""
    return F.transform(F.split(string, ""), F.ascii)


def train(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratios of 128 x 128 character pairs, from labelled strings.

    Pairs are counted on the cluster; one row for each pair and label comes back.
    """
    s = F.col("string")
    codes = labelled.where(s.rlike(r"^\p{ASCII}{2,}$")).select("is_random", _codes(s).alias("codes"))
    pairs = codes.select("is_random", F.explode(F.arrays_zip("codes", F.slice("codes", F.lit(2), F.size("codes")).alias("next"))).alias("p"))
    pairs = pairs.where("p.next is not null").select("is_random", (F.col("p.codes") * 128 + F.col("p.next")).alias("pair"))
    counts = {(r["is_random"], r["pair"]): r["n"] for r in pairs.groupBy("is_random", "pair").agg(F.count("*").alias("n")).collect()}
    before: Counter = Counter()
    after: Counter = Counter()
    for (label, pair), n in counts.items():
        before[label, pair // 128] += n
        after[label, pair % 128] += n
    every = {label: sum(n for (own, _), n in counts.items() if own == label) for label in (True, False)}

    def chance(label: bool, pair: int) -> float:
        """Chance of the second character after the first; of rare firsts, mostly that of the second alone."""
        alone = (after[label, pair % 128] + 0.1) / (every[label] + 12.8)
        return (counts.get((label, pair), 0) + 5 * alone) / (before[label, pair // 128] + 5)

    return [max(-MOST, min(MOST, math.log(chance(True, p) / chance(False, p)))) for p in range(128 * 128)]


def _evidence(string: Column, ratios: list[float]) -> Column:
    """The highest sum of log-likelihood ratios beyond ``RATIO`` of any stretch of a string."""
    table = F.lit(np.array(ratios) - RATIO)

    def step(state: Column, code: Column) -> Column:
        # A stretch ends where its sum falls to 0.  The first character follows none.
        ratio = F.when(state["last"] >= 0, F.get(table, state["last"] * 128 + code)).otherwise(F.lit(0.0))
        sums = F.array(F.greatest(state["now"] + ratio, F.lit(0.0)))
        after = lambda now: F.struct(now.alias("now"), F.greatest(state["best"], now).alias("best"), code.alias("last"))
        return F.element_at(F.transform(sums, after), 1)

    start = F.struct(F.lit(0.0).alias("now"), F.lit(0.0).alias("best"), F.lit(-1).alias("last"))
    return F.aggregate(_codes(string), start, step)["best"]


def scan(docs: DataFrame, ratios: list[float], text: str = "text") -> DataFrame:
    """``docs`` with ``secret_spans``: start, kind (a position in ``KINDS``) and end of every secret, in order.

    Spans of known forms may overlap; random strings are added where they
    touch none of those.  Null and empty texts have no spans.  A column that
    is already named ``secret_spans`` is replaced.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    long_value = lambda hit: F.length(F.regexp_extract(hit, ASSIGNMENT, 2)) >= VALUE_LENGTH
    known = F.concat(_spans(whole, ASSIGNMENT, 0, long_value), _spans(whole, ACCESS_KEY, 1), _spans(whole, HEXADECIMAL, 2))
    found = docs.withColumn("secret_spans", known)
    random = _spans(whole, CANDIDATE, 3, lambda hit: _evidence(hit, ratios) >= EVIDENCE)
    new = F.filter(random, lambda r: ~F.exists("secret_spans", lambda k: (k["start"] < r["stop"]) & (r["start"] < k["stop"])))
    return found.withColumn("secret_spans", F.array_sort(F.concat("secret_spans", new)))


def described(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every stretch that spans cover replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"), out.alias("out"))

    done = F.aggregate(spans, start, step)
    rest = F.substring(text, done["at"] + 1, F.length(text) - done["at"])
    return F.when(F.size(spans) > 0, F.concat(done["out"], rest)).otherwise(text)
