"""Chat records of many layouts turned into one training template.

Records come as JSON in whatever layout their publisher chose: message lists,
prompt and response, instruction with optional input, and so on. A record's
layout is recognised by a fingerprint, the hash of its nested field paths, which
selects a declared mapping to canonical turns of role and text. Only paths that some
mapping uses are looked at, so ids, names and other extra fields change nothing.

The template writes a turn as ``<s>role``, a new line, the text and ``</s>``. A new line in
a role becomes ``%0A`` and a per cent sign ``%25``.
Control strings that occur inside a text are escaped by a backslash after their
first character (and one more where backslashes already stand there), so the
output can be read back to exactly the turns that went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN = "array<struct<role:string,text:string>>"


def _list_of(field: str, role: str, text: str) -> str:
    got = f"try_variant_get(record, '$.{field}', 'array<struct<{role}:string,{text}:string>>')"
    return f"transform({got}, m -> struct(m.{role} as role, m.{text} as text))"


def _pair(first: str, second: str) -> str:
    field = lambda name: f"try_variant_get(record, '$.{name}', 'string')"
    return f"array(struct('user' as role, {field(first)} as text), struct('assistant' as role, {field(second)} as text))"


_WITH_INPUT = (
    "array(struct('user' as role, concat_ws('\\n\\n', try_variant_get(record, '$.instruction', 'string'), "
    "nullif(try_variant_get(record, '$.input', 'string'), '')) as text), "
    "struct('assistant' as role, try_variant_get(record, '$.output', 'string') as text))"
)

# Field paths of each known layout and the SQL expression that turns a record of that
# layout into canonical turns. A list without members has no paths below it.
LAYOUTS = {
    ("messages", "messages.content", "messages.role"): _list_of("messages", "role", "content"),
    ("conversations", "conversations.from", "conversations.value"): _list_of("conversations", "from", "value"),
    ("turns", "turns.role", "turns.text"): _list_of("turns", "role", "text"),
    **{(field,): f"if(try_variant_get(record, '$.{field}[0]') is null, array(), null)" for field in ("messages", "conversations", "turns")},
    ("prompt", "response"): _pair("prompt", "response"),
    ("completion", "prompt"): _pair("prompt", "completion"),
    ("answer", "question"): _pair("question", "answer"),
    ("instruction", "output"): _pair("instruction", "output"),
    ("input", "instruction", "output"): _WITH_INPUT,
}
KNOWN_PATHS = sorted({path for paths in LAYOUTS for path in paths})

# What follows the < or [ of a control string in this and other common templates.
_CONTROL = r"/?s>|/?INST\]|/?SYS>>|\|[a-z_]+\|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_CONTROL})", "$1$2$3")


def _one_line(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _all_lines(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _has(path: str) -> str:
    field, _, inner = path.partition(".")
    if not inner:
        return f"try_variant_get(record, '$.{field}') is not null"
    members = f"try_variant_get(record, '$.{field}', 'array<variant>')"
    return f"exists({members}, m -> try_variant_get(m, '$.{inner}') is not null)"


def fingerprint() -> Column:
    """The hash of the known paths that a parsed ``record`` has."""
    return F.xxhash64(F.concat_ws(" ", *[F.when(F.expr(_has(path)), path) for path in KNOWN_PATHS]))


def canonical_turns(records: DataFrame) -> DataFrame:
    """Add ``fingerprint`` and ``turns`` to records (``record``: JSON text).

    Text or role missing or null: empty. Records that are null, do not parse or
    have an unknown layout get null turns; their fingerprint (null if they do
    not parse) tells which mapping to declare.
    """
    parsed = records.withColumn("record", F.try_parse_json("record")).withColumn(
        "fingerprint", fingerprint()
    ).withColumn("fingerprint", F.when(F.col("record").isNotNull(), F.col("fingerprint")))
    turns = F.lit(None).cast(TURN)
    for paths, mapping in LAYOUTS.items():
        turns = F.when(F.col("fingerprint") == F.xxhash64(F.lit(" ".join(sorted(paths)))), F.expr(mapping).cast(TURN)).otherwise(turns)
    clean = F.transform(
        turns,
        lambda t: F.struct(
            F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")
        ),
    )
    return parsed.withColumn("turns", clean).drop("record")


def format_chats(records: DataFrame) -> DataFrame:
    """Format chat records for training.

    ``records`` has ``record`` (JSON text) and any other columns, which stay
    unless they bear the name of a column made here. Adds ``fingerprint``,
    ``formatted`` (the text to train on) and ``loss_mask``: the lengths of its
    stretches in characters and whether they are learned. Only what assistants
    say is learned. Records without turns give an empty text; records of an
    unknown layout give null.
    """
    stretch = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    stretches = F.flatten(F.transform(
        "turns",
        lambda t: F.array(
            stretch(F.concat(F.lit("<s>"), escape(_one_line(t["role"])), F.lit("\n")), F.lit(False)),
            stretch(escape(t["text"]), t["role"] == "assistant"),
            stretch(F.lit("</s>"), F.lit(False)),
        ),
    ))
    made = ("fingerprint", "turns", "formatted", "loss_mask")
    return (
        canonical_turns(records.select(*[c for c in records.columns if c not in made]))
        .withColumn("turns", stretches)
        .withColumn("formatted", F.array_join(F.col("turns.text"), ""))
        .withColumn("loss_mask", F.transform(
            "turns", lambda s: F.struct(F.char_length(s["text"]).alias("chars"), s["learned"].alias("learned"))
        ))
        .drop("turns")
    )


def read_turns(formatted: Column) -> Column:
    """The turns that a formatted text holds, unescaped."""
    pieces = F.filter(F.split(formatted, "</s>", -1), lambda p: p != "")
    body = lambda p: F.substring(p, F.lit(4), F.char_length(p))
    return F.transform(
        pieces,
        lambda p: F.struct(
            _all_lines(unescape(F.substring_index(body(p), "\n", 1))).alias("role"),
            unescape(F.substring(p, F.locate("\n", p) + 1, F.char_length(p))).alias("text"),
        ),
    )


def learned_texts(formatted: Column, loss_mask: Column) -> Column:
    """The stretches of a formatted text that are learned, unescaped, in order."""
    start = F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts"))

    def step(s: Column, m: Column) -> Column:
        found = F.array(unescape(F.substring(formatted, s["at"], m["chars"])))
        return F.struct((s["at"] + m["chars"]).alias("at"), F.when(m["learned"], F.concat(s["texts"], found)).otherwise(s["texts"]).alias("texts"))

    return F.aggregate(loss_mask, start, step, lambda s: s["texts"])
