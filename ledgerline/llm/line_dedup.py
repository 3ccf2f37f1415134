"""Removing lines that repeat an earlier line, exactly or up to one edit.

A line goes if an earlier one in the corpus (smaller doc_id, or higher up in the
same document) equals it or differs by one inserted, deleted or replaced
character. The search is a deletion-neighbourhood join: a line emits hashed
keys for itself and for every form with one character deleted; lines that meet
in a key are compared, and the earliest stays.

Emitting a key per character of the whole corpus would dwarf the corpus, so two
exact steps come first. Equal lines are folded into their first occurrence. And
two lines one edit apart agree on their first or on their last half: only lines
that share a half with a different line emit their variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import may_contain, membership_bits, part_by_key, stored

# One edit turns a short line into another word or number as easily as into a copy.
EDITED_CHARS = 20
# Halves are compared among lines whose lengths share a multiple of this.
LENGTH_STEP = 8
# Longs in the bitmap of lines whose text is fetched for the variants: 512 KiB.
BITMAP_WORDS = 1 << 16


def _lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Every line that may be removed, with its place."""
    return (
        documents.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
        .withColumn("line", F.rtrim("line"))
        .withColumn("length", F.char_length("line"))
        .where(F.col("length") >= min_chars)
    )


def _half_keys(line: Column, length: Column) -> Column:
    """Hashes of the line's first and last half, cut at lengths that lines one
    character longer or shorter use as well."""

    def keys(step: Column) -> list[Column]:
        half = F.floor((step * LENGTH_STEP - 1) / 2).cast("int")
        return [
            F.xxhash64(F.lit("first"), step, F.left(line, half)),
            F.xxhash64(F.lit("last"), step, F.right(line, half)),
        ]

    here, shorter = (F.floor(n / LENGTH_STEP) for n in (length, length - 1))
    return F.when(here == shorter, F.array(*keys(here))).otherwise(F.array(*keys(here), *keys(shorter)))


def _blocks(lines: DataFrame, full_length: Column, missing: int) -> DataFrame:
    """Lines cut at a block of about the square root of ``full_length`` characters,
    once for every block. ``missing`` is 1 where the line is seen as one of
    ``full_length`` characters that lost one in that block."""
    width = F.ceil(F.sqrt(full_length)).cast("int")
    begin, size = F.col("block") * F.col("width"), F.col("width") - missing
    return (
        lines.withColumns({"full": full_length, "width": width})
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.col("full") - 1) / F.col("width")).cast("int"))))
        .select(
            "place",
            F.lit(missing == 1).alias("is_whole"),
            F.xxhash64(
                "full", "block",
                F.xxhash64(F.left("line", begin)),
                F.xxhash64(F.substring("line", begin + size + 1, F.col("length") + 1)),
            ).alias("rest"),
            F.substring("line", begin + 1, size).alias("middle"),
        )
    )


def _variants(lines: DataFrame) -> DataFrame:
    """Hashed deletion variants of lines (columns ``place``, ``line``, ``length``).

    A variant is hashed as a block and the rest of the line, so long lines stay
    cheap, and only blocks whose rest occurs in another line are varied. ``kind``
    tells how members of a key relate: 'replace' members miss the same
    character and are all one replacement apart; a 'whole' member equals what
    every 'shorter' member is after its deletion.
    """
    blocks = stored(_blocks(lines, F.col("length") + 1, 1).union(_blocks(lines, F.col("length"), 0)), "line-blocks")
    shared = blocks.groupBy("rest").agg((F.min("place") != F.max("place")).alias("shared")).where("shared").select("rest")
    blocks = blocks.join(shared, "rest")
    whole = blocks.where("is_whole").select("place", F.lit("whole").alias("kind"), F.xxhash64("rest", "middle").alias("key"))
    cut = (
        blocks.where("not is_whole and middle <> ''")
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.char_length("middle"))))
        .withColumn("middle", F.concat(F.left("middle", F.col("at") - 1), F.substring("middle", F.col("at") + 1, F.char_length("middle"))))
    )
    keys = F.array(
        F.struct(F.lit("shorter").alias("kind"), F.xxhash64("rest", "middle").alias("key")),
        F.struct(F.lit("replace").alias("kind"), F.xxhash64("rest", "middle", "at").alias("key")),
    )
    return whole.union(cut.select("place", F.inline(keys)))


def _near_repeats(documents: DataFrame, lines: DataFrame, min_chars: int) -> DataFrame:
    """First occurrences (``place``) with an earlier line one edit away."""
    halves = lines.select("place", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    partners = stored(halves.join(shared, "half").select("place").distinct(), "lines-sharing-a-half")
    bits = stored(
        membership_bits(partners.select(F.xxhash64("place.doc_id", "place.line_no").alias("key")), BITMAP_WORDS), "line-bitmap"
    )
    # The bitmap keeps the text of all other lines out of the shuffle.
    texts = (
        _lines(documents, min_chars)
        .where(may_contain(bits.scalar(), F.xxhash64("doc_id", "line_no"), BITMAP_WORDS))
        .select(F.struct("doc_id", "line_no").alias("place"), "line", "length")
    )
    texts = stored(texts.join(partners, "place", "left_semi"), "candidate-lines")

    keyed = _variants(texts).withColumn("group", F.when(F.col("kind") == "replace", 1).otherwise(0))
    same_key = Window.partitionBy("key", "group")
    first = {kind: F.min(F.when(F.col("kind") == kind, F.col("place"))).over(same_key) for kind in ("replace", "whole", "shorter")}
    earliest = (
        F.when(F.col("kind") == "replace", first["replace"])
        .when(F.col("kind") == "whole", first["shorter"])
        .otherwise(first["whole"])
    )
    pairs = keyed.withColumn("earlier", earliest).where("earlier < place").select("place", "earlier").distinct()
    return (
        pairs.join(texts.select("place", "line"), "place")
        .join(texts.select(F.col("place").alias("earlier"), F.col("line").alias("earlier_line")), "earlier")
        .where(F.levenshtein("line", "earlier_line", 1).between(0, 1))
        .select("place").distinct()
    )


def remove_repeated_lines(documents: DataFrame, min_chars: int = 1, edited_chars: int = EDITED_CHARS) -> DataFrame:
    """The documents without lines that repeat an earlier line.

    ``documents`` needs ``doc_id`` and ``text``; all columns come back, with the
    new text, and two are added: ``lines`` (of the original text) and
    ``removed_lines``, which replace columns of those names. White space at a
    line's end does not count in comparisons. Lines under ``min_chars`` characters always
    stay: by default only blank ones, which part paragraphs. Lines that differ by an edit
    are told from exact repeats, and stay, if they have fewer than ``edited_chars``
    characters. A null text stays null with 0 lines; an empty text has one
    line. Rows that repeat a doc_id count as one document and are treated alike.
    """
    places = stored(
        _lines(documents, max(min_chars, 1)).select(
            F.struct("doc_id", "line_no").alias("place"),
            F.xxhash64("line").alias("hash"),
            F.xxhash64("length", F.lit(1), "line").alias("check"),
            F.when(F.col("length") >= edited_chars, _half_keys(F.col("line"), F.col("length"))).alias("halves"),
        ),
        "line-places",
    )
    # One row per distinct line; the two hashes together tell lines apart.
    lines = stored(
        places.groupBy("hash", "check").agg(
            F.min("place").alias("place"), F.count("*").alias("n"), F.first("halves").alias("halves")
        ),
        "distinct-lines",
    )
    near = _near_repeats(documents, lines, max(min_chars, edited_chars)).select("place", F.lit(True).alias("near"))
    gone = (
        lines.join(near, "place", "left")
        .where("n > 1 or near")
        .select("hash", "check", F.col("place").alias("first"), F.coalesce("near", F.lit(False)).alias("near"))
    )
    removed = stored(
        places.select("hash", "check", "place").join(gone, ["hash", "check"])
        .where("near or place <> first")
        .groupBy(F.col("place.doc_id").alias("doc_id"))
        .agg(F.array_sort(F.collect_set("place.line_no")).alias("_removed")),
        "removed-lines",
    )
    columns = [c for c in documents.columns if c not in ("lines", "removed_lines")]
    all_lines, out = F.split("text", "\n", -1), F.col("_removed")
    # The stretches between removed lines, each taken whole.
    begins = F.concat(F.array(F.lit(0)), F.transform(out, lambda x: x + 1))
    ends = F.concat(out, F.array(F.size("_lines")))
    kept = F.flatten(F.zip_with(begins, ends, lambda b, e: F.slice(F.col("_lines"), b + 1, e - b)))
    text = F.when(out.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    changed, whole = part_by_key(documents.select(*columns), removed, "doc_id")
    return (
        changed.join(removed, "doc_id", "left")
        .unionByName(whole.withColumn("_removed", F.lit(None).cast(removed.schema["_removed"].dataType)))
        .withColumn("_lines", all_lines)
        .select(
            *[text.alias("text") if c == "text" else F.col(c) for c in columns],
            F.when(F.col("text").isNull(), 0).otherwise(F.size("_lines")).cast("long").alias("lines"),
            F.coalesce(F.size("_removed"), F.lit(0)).cast("long").alias("removed_lines"),
        )
    )
