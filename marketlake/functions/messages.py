"""Quote messages: base64-wrapped UTF-8 JSON bodies, decoded and encoded
with native expressions only (regex, ``unbase64``, ``from_json``, ``to_json``).

A message is accepted when its ``data`` is standard padded base64, the bytes
are valid UTF-8, the text is one JSON object whose ``Ticker`` and ``Datetime``
are strings (``Datetime`` shaped ``YYYY-MM-DD HH:MM:SS``; a ``T`` between date
and time is also read), and the five numeric keys are absent, null, numbers or
the bare token ``NaN``.  Otherwise the first failing stage names the reason.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numeric import nan_to_null
from marketlake.schemas import MESSAGE_NUMBER_KEYS, QUOTE_TABLE_COLUMNS

REJECT_REASONS = ("bad_base64", "bad_utf8", "bad_json", "missing_key")

DATETIME_TEXT_RE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
STRICT_DATETIME_TEXT_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# A bare NaN as a key's value, which strict JSON lacks.  Text that only looks
# like one lies between quotes, where a quote before the colon has a backslash.
BARE_NAN_RE = r'(?<!\\)("\s*:\s*)NaN(?=\s*[,}])'

TEXT_KEYS = ("Ticker", "Datetime")
NUMBER_COLUMNS = {"ref_price": "Reference", "ceiling_price": "Ceiling", "floor_price": "Floor", "matched_price": "Matched", "volume": "Volume"}
assert set(NUMBER_COLUMNS.values()) == set(MESSAGE_NUMBER_KEYS)
_KEYS = sorted((*TEXT_KEYS, *MESSAGE_NUMBER_KEYS))
# The types of all keys' values, as one text: strings, or numbers, or null (also for absent keys).
KINDS_RE = (
    "^OBJECT<"
    + ", ".join(f"{key}: (?:VOID|{'STRING' if key in TEXT_KEYS else 'BIGINT|DOUBLE|FLOAT|DECIMAL[(][0-9, ]+[)]'})" for key in _KEYS)
    + ">$"
)

# A body as typed fields; ``_fault`` is set if a value has the wrong type or the text is no JSON.
BODY_SCHEMA = ", ".join([*(f"{key} string" for key in TEXT_KEYS), *(f"{key} double" for key in MESSAGE_NUMBER_KEYS), "_fault string"])
BODY_OPTIONS = {"columnNameOfCorruptRecord": "_fault", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _once(*columns: Column) -> Column:
    """The columns from a one-row generator: later filters and projections
    stay above it and do not repeat the work, as they would with a projection."""
    return F.inline(F.array(F.struct(*columns)))


def _standard_base64(data: Column, decoded: Column) -> Column:
    """Whether ``data`` is padded base64 without other characters, given its bytes (null if unreadable).
    Decoding also allows blanks and missing padding, but then there are fewer bytes than the length tells."""
    padding = F.when(data.endswith("=="), 2).when(data.endswith("="), 1).otherwise(0)
    return F.when(data.isNotNull(), F.coalesce(F.octet_length(decoded) * 4 == F.octet_length(data) * 3 - padding * 4, F.lit(False)))


def _surely_typed(body: Column) -> Column:
    """Whether the typed fields are what the text says.  A number or an object read as
    ticker never begins with a capital, and a quoted number that passes is not finite."""
    largest = F.greatest(*[F.abs(body[key]) for key in MESSAGE_NUMBER_KEYS])
    ticker = body["Ticker"].between("A", "[") & body["Datetime"].isNotNull()
    return F.coalesce(body["_fault"].isNull() & ticker & F.coalesce(largest < float("inf"), F.lit(True)), F.lit(False))


def _surely_alone(text: Column, body: Column) -> Column:
    """Whether the text is one object with each key once: it has no more commas than
    stand between the fields that were read, and its only closing brace ends it."""
    filled = sum((body[key].isNotNull().cast("int") for key in _KEYS), F.lit(0))
    size = F.octet_length(text)  # known without a walk over the text, unlike its number of characters
    commas = size - F.octet_length(F.replace(text, F.lit(","), F.lit("")))
    return text.startswith("{") & (F.octet_length(F.substring_index(text, "}", 1)) == size - 1) & (commas == filled - 1)


def classify_messages(messages: DataFrame, t_separator: bool = True) -> DataFrame:
    """Add ``reason`` (null when accepted) and the decoded quote columns.

    Input columns: ``message_id``, ``publish_time``, ``data``.  Output keeps
    ``data`` and adds ``ticker``, ``quote_time`` and the five prices; decoded
    columns are null on rejected rows.
    With ``t_separator=False`` only a space may separate date and time.

    Bodies are read straight into typed fields, which is fast but lets some
    faults pass, such as a repeated key or a number as ticker.  Where one is
    possible, the body is also parsed strictly and, if need be, read value by value.
    """
    message = ["message_id", "publish_time", "data"]
    staged = messages.select(*message, F.try_to_binary("data", F.lit("base64")).alias("_bytes"))
    staged = staged.select(*message, _standard_base64(F.col("data"), F.col("_bytes")).alias("_b64_ok"), F.col("_bytes").cast("string").alias("_text"))
    utf8_ok = F.is_valid_utf8(F.col("_text"))
    text = F.when(F.col("_b64_ok") & utf8_ok, F.col("_text"))
    strict = F.when(text.contains("NaN"), F.regexp_replace(text, BARE_NAN_RE, "$1null")).otherwise(text)
    staged = staged.select(*message, "_b64_ok", utf8_ok.alias("_utf8_ok"), strict.alias("_text"))
    staged = staged.select("*", F.from_json("_text", BODY_SCHEMA, BODY_OPTIONS).alias("_typed"))
    staged = staged.select("*", _surely_typed(F.col("_typed")).alias("_sure"))
    # In brackets, a second value or anything else after the object shows.
    body = F.try_parse_json(F.concat(F.lit("["), "_text", F.lit("]")))
    alone = F.col("_sure") & _surely_alone(F.col("_text"), F.col("_typed"))
    staged = staged.select("*", alone.alias("_alone")).select("*", F.when(~F.col("_alone"), body).alias("_body"))
    one = F.col("_body").isNotNull() & F.col("_text").rlike(r"^\s*[{]") & F.try_variant_get("_body", "$[1]", "variant").isNull()
    unsure = F.when(~F.col("_sure"), F.col("_body"))
    staged = staged.select(*message, "_b64_ok", "_utf8_ok", "_typed", "_sure", (F.col("_alone") | one).alias("_one"), unsure.alias("_body"))
    values = F.struct(*[F.try_variant_get("_body", f"$[0].{key}", "variant").alias(key) for key in _KEYS])
    kinds_ok = F.col("_sure") | F.schema_of_variant(F.to_variant_object(values)).rlike(KINDS_RE)
    read = lambda key, kind: F.when(F.col("_sure"), F.col("_typed")[key]).otherwise(F.try_variant_get("_body", f"$[0].{key}", kind))
    staged = staged.select(
        *message, "_b64_ok", "_utf8_ok", (F.col("_one") & kinds_ok).alias("_json_ok"),
        read("Datetime", "string").alias("_written"), read("Ticker", "string").alias("ticker"),
        *[read(key, "double").alias(c) for c, key in NUMBER_COLUMNS.items()],
    )
    shape = DATETIME_TEXT_RE if t_separator else STRICT_DATETIME_TEXT_RE
    written = F.col("_written")
    staged = staged.select("*", F.when(written.rlike(shape), written.try_cast("timestamp_ntz")).alias("quote_time"))
    unreadable_time = written.isNotNull() & F.col("quote_time").isNull()
    reason = (
        F.when(~F.col("_b64_ok"), F.lit("bad_base64"))
        .when(~F.col("_utf8_ok"), F.lit("bad_utf8"))
        .when(~F.coalesce("_json_ok", F.lit(False)) | unreadable_time, F.lit("bad_json"))
        .when(F.col("ticker").isNull() | written.isNull(), F.lit("missing_key"))
    )
    staged = staged.select(*message, _once(reason.alias("reason"), "quote_time", "ticker", *NUMBER_COLUMNS))
    prices = [F.when(F.col("reason").isNull(), nan_to_null(F.col(c))).alias(c) for c in NUMBER_COLUMNS]
    return staged.select(*message, "reason", "quote_time", "ticker", *prices)


def accepted_quotes(classified: DataFrame) -> DataFrame:
    """Typed quotes of accepted messages, in the quote table's column order."""
    return classified.where(F.col("reason").isNull()).select(*QUOTE_TABLE_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    """Rejected messages of a classified log: id, publish time, data and reason."""
    return classified.where(F.col("reason").isNotNull()).select("message_id", "publish_time", "data", "reason")


def quote_json(
    ticker: Column,
    ref_price: Column,
    ceiling_price: Column,
    floor_price: Column,
    matched_price: Column,
    volume: Column,
    quote_time: Column,
) -> Column:
    """One JSON object per quote with every key written, nulls as ``null``;
    non-ASCII text is left unescaped."""
    body = F.struct(
        ticker.alias("Ticker"),
        ref_price.alias("Reference"),
        ceiling_price.alias("Ceiling"),
        floor_price.alias("Floor"),
        matched_price.alias("Matched"),
        volume.alias("Volume"),
        quote_time.cast("string").alias("Datetime"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def base64_utf8(text: Column) -> Column:
    """Standard padded base64 of the text's UTF-8 bytes, on one line (Spark
    may break base64 output into 76-character lines; the breaks are removed)."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), r"[\r\n]", "")


def decode_quotes(messages: DataFrame) -> DataFrame:
    """Typed quotes of the messages that decode and carry a ticker and a time."""
    return accepted_quotes(classify_messages(messages))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that do not decode, each with the first failing stage."""
    return rejected(classify_messages(messages))


def encode_quotes(quotes: DataFrame) -> DataFrame:
    """Typed quotes as messages: ``message_id``, the JSON ``value`` and its
    base64 ``data``; decoding ``data`` gives the quotes back."""
    value = quote_json(
        F.col("ticker"), F.col("ref_price"), F.col("ceiling_price"), F.col("floor_price"),
        F.col("matched_price"), F.col("volume"), F.col("quote_time"),
    )
    return quotes.select("message_id", value.alias("value")).withColumn("data", base64_utf8(F.col("value")))
