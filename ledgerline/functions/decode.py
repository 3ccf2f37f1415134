"""Strict decoding of transaction messages.

A message value decodes when it starts with a double-quoted JSON object whose
names are among the twelve transaction fields (exact case) and whose
``transactionId`` is present and not null. Text after the object is ignored. If a
name repeats, all its values must be valid and the last one counts. Field rules:

* text fields take strings or null; a number or boolean becomes its JSON text;
  missing means null;
* ``productPrice`` and ``totalCost`` take numbers or numeric text; missing or
  null gives 0.0 (``totalCost`` is never recomputed);
* ``productQuantity`` takes an integer, integer text, or a fraction cut toward
  zero; missing or null gives 0; other text rejects;
* ``transactionDate`` takes ISO date-time text with optional fraction and
  offset (no offset means UTC) or integer epoch milliseconds, cut to whole
  milliseconds; missing means null; other text rejects;
* an object or array as any field value rejects the message.

Everything runs as Catalyst expressions. A message is first read as a map of
texts, which settles the ordinary ones: known names, none of them twice, and
values that mean the same whether or not they were quoted. Only the others are
read again with their JSON types (Spark's VARIANT) and judged pair by pair.
``decode_messages`` keeps every record and adds a ``reason`` column that is null
for accepted records; accepted rows, the quarantine and the fail-fast decode are
filters over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schemas import (
    AMOUNT_FIELDS,
    DECODED_OUTPUT,
    MESSAGE_FIELDS,
    TEXT_FIELDS,
)

# ISO-8601 date-time: date, 'T', time to seconds, optional fraction, optional
# 'Z' or numeric offset with or without a colon.
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A text that may have been an object, an array or a number before it was read as
# text. Texts are matched together, each in a line of its own.
MAYBE_NOT_TEXT_PATTERN = r"(?m)^([\[{]|-?[0-9][0-9.eE+-]*$)"

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _names() -> Column:
    return F.array(*[F.lit(f) for f in MESSAGE_FIELDS])


def _matching(text: Column, pattern: str) -> Column:
    """The text if it has the pattern, else null."""
    return F.when(text.rlike(pattern), text)


def _typed(field: str, text: Column) -> Column:
    """The value that a quoted text stands for; null if it breaks the field's rule."""
    if field in AMOUNT_FIELDS:
        return _matching(text, NUMBER_TEXT_PATTERN).try_cast("double")
    if field == "productQuantity":
        return _matching(text, INTEGER_TEXT_PATTERN).try_cast("int")
    if field == "transactionDate":
        return F.date_trunc("millisecond", _matching(text, ISO_DATETIME_PATTERN).try_cast("timestamp"))
    return text


def _from_number(field: str, number: Column) -> Column:
    """The value of an unquoted number, given as text."""
    if field in AMOUNT_FIELDS:
        return number.try_cast("double")
    if field == "productQuantity":
        return number.try_cast("double").try_cast("int")
    if field == "transactionDate":
        return F.timestamp_millis(_matching(number, INTEGER_TEXT_PATTERN).try_cast("bigint"))
    return number


def _or_zero(field: str, value: Column) -> Column:
    zero = {"productPrice": 0.0, "totalCost": 0.0, "productQuantity": 0}
    return F.coalesce(value, F.lit(zero[field])) if field in zero else value


def _pair_fault(pair: Column) -> Column:
    """Why one name and value reject a message, or null."""
    name, kind = pair["name"], pair["kind"]
    is_number = kind.isin("-", *"0123456789")
    fault = F.when(~name.isin(*MESSAGE_FIELDS), F.concat(F.lit("unknown field: "), name)).when(
        kind.isin("{", "["), F.concat(F.lit("object or array in field "), name)
    )
    for fields, wanted in (
        (["productQuantity"], "an integer"), (AMOUNT_FIELDS, "a number"), (["transactionDate"], "a date-time"),
    ):
        for field in fields:
            value = F.when(kind == '"', _typed(field, pair["text"])).when(is_number, _from_number(field, pair["text"]))
            fault = fault.when((name == field) & (kind != "n") & value.isNull(), F.lit(f"{field} is not {wanted}"))
    return fault


def _typed_pairs(text: Column, any_names: bool) -> Column:
    """All names and values of a JSON object, in order: the ``name``, the first
    character of the value's JSON text as its ``kind`` ('"' string, 'n' null, '{' object,
    '[' array, 't' or 'f' boolean, a digit or '-' number) and its ``text``.

    With ``any_names``, a name that differs from a field's in ASCII letter case counts
    as that field, and other names are left out with their values.
    """
    pairs = F.map_entries(F.from_json(text, "map<string,variant>", _JSON_OPTIONS))

    def read(pair: Column) -> Column:
        json, written_as = F.to_json(pair["value"]), pair["key"]
        kind = F.substring(json, 1, 1)
        # Parsing drops a number's trailing zeros, which may tell two ids apart.
        pattern = F.concat(F.lit('"'), written_as, F.lit(r'"\s*:\s*(-?[0-9][0-9.eE+-]*)'))
        as_written = F.try_element_at(F.regexp_extract_all(text, pattern, F.lit(1)), F.lit(-1))
        name = written_as
        if any_names:
            lower = F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
            name = F.get(_names(), F.array_position(F.array(*[F.lit(f.lower()) for f in MESSAGE_FIELDS]), lower).cast("int") - 1)
        return F.struct(
            name.alias("name"),
            written_as.alias("written_as"),
            kind.alias("kind"),
            F.when(kind == '"', pair["value"].try_cast("string"))
            .when(name.isin(*TEXT_FIELDS) & kind.isin("-", *"0123456789"), F.coalesce(as_written, json))
            .otherwise(json)
            .alias("text"),
        )

    read_pairs = F.transform(pairs, read)
    return F.filter(read_pairs, lambda pair: pair["name"].isNotNull()) if any_names else read_pairs


def decode_messages(messages: DataFrame, keep_raw: bool = True, any_names: bool = False) -> DataFrame:
    """Decode topic records, keeping all of them, with a rejection ``reason``.

    Input columns: ``key``, ``value`` (binary), ``partition``, ``offset`` and
    ``timestamp``. Output: ``partition``, ``offset``, ``arrival_ts`` (the record
    timestamp), ``key`` and ``value`` if ``keep_raw``, the twelve typed fields and
    ``reason`` (null when the record is accepted). Purely per-row: no shuffle.

    ``any_names`` forgives names: one that differs from a field's only in ASCII letter
    case counts as that field, and any other is ignored with its value. A record that
    has one field under two names is still rejected.
    """
    raw = ["key", "value"] if keep_raw else []
    base = ["partition", "offset", "arrival_ts", *raw, "_text"]
    texts = messages.select(
        "partition", "offset", F.col("timestamp").alias("arrival_ts"), *raw, F.col("value").cast("string").alias("_text")
    ).withColumn("_map", F.from_json("_text", "map<string,string>", _JSON_OPTIONS))
    quick = texts.select(
        *base,
        (F.size(F.array_intersect(F.map_keys("_map"), _names())) == F.size("_map")).alias("_known"),
        *[F.col("_map")[f].alias(f"_s_{f}") for f in MESSAGE_FIELDS],
    )
    typed_fields = [f for f in MESSAGE_FIELDS if f not in TEXT_FIELDS]
    typed = quick.select("*", *[_typed(f, F.col(f"_s_{f}")).alias(f"_q_{f}") for f in typed_fields])
    ordinary = F.col("_known") & F.col("_s_transactionId").isNotNull()
    ordinary &= ~F.concat_ws("\n", *[f"_s_{f}" for f in TEXT_FIELDS]).rlike(MAYBE_NOT_TEXT_PATTERN)
    for f in typed_fields:
        ordinary &= F.col(f"_s_{f}").isNull() | F.col(f"_q_{f}").isNotNull()
    # Null texts cost nothing below, so only the other records are read twice.
    odd = typed.withColumn("_odd", F.lit(True) if any_names else ~F.coalesce(ordinary, F.lit(False)))
    pairs = odd.withColumn("_pairs", _typed_pairs(F.when(F.col("_odd"), F.col("_text")), any_names))

    def last(field: str) -> Column:
        return F.try_element_at(F.filter("_pairs", lambda pair: pair["name"] == field), F.lit(-1))

    picked = pairs.select(
        *base, "_odd", *[f"_s_{f}" for f in TEXT_FIELDS], *[f"_q_{f}" for f in typed_fields], "_pairs",
        *[last(f).alias(f"_p_{f}") for f in MESSAGE_FIELDS],
    )

    def value(field: str) -> Column:
        pair = F.col(f"_p_{field}")
        careful = F.when(pair["kind"] == '"', _typed(field, pair["text"])).when(
            pair["kind"] != "n", _from_number(field, pair["text"])
        )
        first = F.col(f"_s_{field}" if field in TEXT_FIELDS else f"_q_{field}")
        return _or_zero(field, F.when(F.col("_odd"), careful).otherwise(first)).alias(field)

    names = F.array_distinct(F.transform("_pairs", lambda pair: F.struct(pair["name"], pair["written_as"])))
    twice = F.size(names) > F.size(F.array_distinct(F.transform(names, lambda n: n["name"])))
    reason = F.when(
        F.col("_odd"),
        F.when(F.col("_text").isNull(), F.lit("null value (tombstone)"))
        .when(F.col("_pairs").isNull(), F.lit("not a JSON object"))
        .when(twice, F.lit("two names for one field"))
        .otherwise(
            F.coalesce(
                F.get(F.filter(F.transform("_pairs", _pair_fault), lambda fault: fault.isNotNull()), F.lit(0)),
                F.when(F.coalesce(F.col("_p_transactionId")["kind"], F.lit("n")) == "n", F.lit("missing transactionId")),
            )
        ),
    )
    # The decoded row leaves through a generator (one struct per record).
    # Catalyst does not push filters on a generator's output below it, so a
    # filter on ``reason`` or on a decoded field stays above this point;
    # pushed lower, it would inline the parsing into every rule's condition
    # and parse each record dozens of times.
    row = F.struct("partition", "offset", "arrival_ts", *raw, *[value(f) for f in MESSAGE_FIELDS], reason.alias("reason"))
    return picked.select(F.inline(F.array(row)))


def accepted_rows(decoded: DataFrame) -> DataFrame:
    """Rows the strict rules accept, in the decoded-record column order."""
    return decoded.where(F.col("reason").isNull()).select(*DECODED_OUTPUT)


def rejected_rows(decoded: DataFrame) -> DataFrame:
    """Raw records the strict rules reject, with the failed rule."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "key", "value", "reason"
    )


def decode_or_fail(decoded: DataFrame) -> DataFrame:
    """Accepted rows, but the job fails on the first rejected record.

    ``raise_error`` sits in the filter so Catalyst cannot prune it away; the
    error names the record's partition, offset and failed rule.
    """
    check = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(
            F.concat(
                F.lit("rejected record at partition "),
                F.col("partition").cast("string"),
                F.lit(" offset "),
                F.col("offset").cast("string"),
                F.lit(": "),
                F.col("reason"),
            )
        ),
    ).otherwise(F.lit(True))
    return decoded.where(check).select(*DECODED_OUTPUT)


def _sql_file(name: str) -> str:
    from pathlib import Path

    return (Path(__file__).with_name(name)).read_text()


# DuckDB statement of the same rules over a ``txn_messages`` view: every record
# with its decoded fields and a ``rejected`` flag.
DECODED_MESSAGES_SQL = _sql_file("decoded_messages.sql")

# DuckDB: the accepted records in the decoded-record column order.
ACCEPTED_TRANSACTIONS_SQL = (
    "SELECT \"partition\", \"offset\", arrival_ts, \"transactionId\", \"productId\", "
    "\"productName\", \"productCategory\", \"productPrice\", \"productQuantity\", "
    "\"productBrand\", \"totalCost\", currency, \"customerId\", \"transactionDate\", "
    "\"paymentMethod\" FROM (" + DECODED_MESSAGES_SQL + ") WHERE NOT rejected"
)

# DuckDB: the rejected raw records (the failed rule's wording is free).
QUARANTINE_SQL = (
    "SELECT \"partition\", \"offset\", \"key\", \"value\" FROM ("
    + DECODED_MESSAGES_SQL
    + ") WHERE rejected"
)
