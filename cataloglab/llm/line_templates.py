"""Dropping lines that recur across documents, by log-template trees.

Log parsers sort lines into a tree of fixed depth: by number of tokens first,
then by leading tokens, with templates in the leaves whose variable fields are
generalised. Boilerplate in a corpus looks the same: the same line with another
number, date or name in it.

A line that stands in two documents as it is recurs. A template with varying
fields recurs once three of its wordings come from different documents, so that
two sentences built alike both stay. Numbers may vary, and so may a third of the
words, namely those that fewest lines of the leaf have at that place; fixed words
must make up half of all fields. Bars and other marks are no words.

Only built-in functions are used. Most lines are alone in their leaf, so leaves
are counted first, from narrow rows, and only lines of crowded leaves are taken
apart. A bitmap of fixed size tells those leaves from others during the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cataloglab.llm.text_blocks import quoted
from cataloglab.session import checkpointed

LEADING = 2             # tokens that choose the leaf, besides their number
WORDINGS = 3            # that make a template, each from another document
LEAF_BITS = 24          # the bitmap of leaves has two to this power bits: 2 MB
NUMBER = "<*>"
BLANKS = r"[ \t\r\f\x0B]"


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Non-blank lines with single spaces (``line``), their ``doc``, the text's
    ``print``, their place ``at`` and, with numbers generalised, their ``fields``."""
    text = F.col(quoted(text_col))
    value, line = F.col("value"), F.col("line")
    uneven = value.startswith(" ") | value.endswith(" ")
    for blank in ("  ", "\t", "\r", "\f", "\x0b"):
        uneven = uneven | value.contains(blank)
    even = F.when(uneven, F.trim(F.regexp_replace(value, BLANKS + "+", " "))).otherwise(value)
    fields = F.when(line.rlike("[0-9]"), F.regexp_replace(line, r"[^ 0-9]*+[0-9][^ ]*+", NUMBER)).otherwise(line)
    return (docs.select(_doc(id_col), F.xxhash64(text).alias("print"), F.posexplode(F.split(text, "\n")).alias("at", "value"))
            .select("doc", "print", "at", even.alias("line")).filter("line <> ''")
            .select("doc", "print", "at", "line", fields.alias("fields")))


def _leaf() -> Column:
    fields = F.col("fields")
    tokens = F.length(fields) - F.length(F.replace(fields, F.lit(" "), F.lit("")))
    return F.xxhash64(tokens, F.substring_index(fields, " ", LEADING)).alias("leaf")


def _same_line() -> list[Column]:
    """128 bits that stand for a line."""
    return [F.xxhash64("line").alias("x"), F.xxhash64(F.lit(1), "line").alias("y")]


def _bit(leaf: Column) -> tuple[Column, Column]:
    """A leaf's place in the bitmap: which of its 64-bit words, and which bit."""
    place = leaf.bitwiseAND((1 << LEAF_BITS) - 1)
    return F.shiftright(place, 6).cast("int"), place.bitwiseAND(63).cast("int")


def _bitmap(leaves: DataFrame) -> Column:
    """The bitmap of ``leaves`` as one array, read as a scalar subquery."""
    word, bit = _bit(F.col("leaf"))
    own = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    filled = leaves.select(word.alias("word"), own.alias("own")).groupBy("word").agg(F.bit_or("own").alias("own"))
    every = leaves.sparkSession.range(1 << LEAF_BITS - 6).select(F.col("id").cast("int").alias("word"))
    rows = every.join(filled, "word", "left").select(F.struct("word", F.coalesce("own", F.lit(0)).alias("own")).alias("w"))
    return rows.agg(F.array_sort(F.collect_list("w")).getField("own")).scalar()


def _templates(candidates: DataFrame) -> DataFrame:
    """Lines (``x``, ``y``) of recurring templates and the ``first`` document of each.

    ``candidates`` has each line once, with its leaf, fields and first document.
    """
    lines = checkpointed(candidates.withColumn("id", F.monotonically_increasing_id()))
    kind = F.when(F.col("col") == NUMBER, 1).when(F.col("col").rlike(r"\p{L}"), 2).otherwise(0)
    tokens = lines.select("id", "leaf", F.posexplode(F.split("fields", " "))).select(
        "id", "pos", kind.alias("kind"), F.xxhash64("leaf", "pos", "col").alias("token"))
    # Stored, so that the join can split a token that most lines of a crowded leaf have.
    common = checkpointed(tokens.groupBy("token").agg(F.count("*").alias("n")).filter("n > 1"))
    # Marks and numbers come first and stay, then words, the most common first.
    order = F.struct((F.col("kind") == 2).alias("word"), (-F.coalesce("n", F.lit(1))).alias("rank"), "pos", "token")
    fixed = F.col("words") - F.floor(F.col("words") / 3)
    kept = F.slice("ranked.token", F.lit(1), (F.size("ranked") - F.col("words") + fixed).cast("int"))
    filed = checkpointed(
        tokens.join(common, "token", "left").groupBy("id").agg(
            F.array_sort(F.collect_list(order)).alias("ranked"), F.count_if(F.col("kind") == 2).alias("words"),
            F.count_if(F.col("kind") == 1).alias("numbers"))
        .filter((F.col("words") > 0) & (fixed * 2 >= F.col("words") + F.col("numbers")))
        .select("id", F.xxhash64(kept).alias("t"), F.xxhash64(F.lit(1), kept).alias("u"))
        .join(lines.select("id", "x", "y", "first"), "id"))
    recurring = checkpointed(filed.groupBy("t", "u").agg(
        F.min("first").alias("low"), F.count_distinct("first").alias("docs"))
        .filter(F.col("docs") >= WORDINGS).select("t", "u", "low"))
    return filed.join(recurring, ["t", "u"]).select("x", "y", F.col("low").alias("first"))


def recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines to drop: ``doc`` (id), ``print`` (hash of the text) and ``places``,
    the positions of lines that recur from a document with a smaller id."""
    lines = _lines(docs, id_col, text_col)
    filed = checkpointed(lines.select("doc", "print", "at", *_same_line(), _leaf()))
    distinct = checkpointed(filed.groupBy("x", "y").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last"), F.first("leaf").alias("leaf")))
    crowded = distinct.groupBy("leaf").agg(
        F.count("*").alias("n"), F.min("first").alias("low"), F.max("first").alias("high")).filter(
        (F.col("n") >= WORDINGS) & (F.col("low") < F.col("high"))).select("leaf")
    word, bit = _bit(F.col("leaf"))
    open_ = F.call_function("getbit", F.get(_bitmap(crowded), word), bit) == 1
    # A column that depends on the partition keeps the filter behind the others, so
    # that lines are not taken apart once more for it.
    candidates = (lines.select("doc", "line", "fields", _leaf(), F.spark_partition_id().alias("part"))
                  .filter((F.col("part") >= 0) & open_)
                  .select("doc", "fields", "leaf", *_same_line()).groupBy("x", "y").agg(
        F.min("doc").alias("first"), F.first("leaf").alias("leaf"), F.first("fields").alias("fields")))
    # Stored, so that the join shuffles both sides anew and can split a crowded line.
    recurring = checkpointed(
        distinct.filter("first < last").select("x", "y", "first").unionByName(_templates(candidates))
        .groupBy("x", "y").agg(F.min("first").alias("first")))
    return (filed.select("doc", "print", "at", "x", "y").join(recurring, ["x", "y"]).filter("first < doc")
            .groupBy("doc", "print").agg(F.collect_set("at").alias("places")))


def _doc(id_col: str) -> Column:
    """The id, with a null standing before all others."""
    return F.coalesce(F.col(quoted(id_col)).cast("bigint"), F.lit(-(1 << 63))).alias("doc")


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove recurring lines from the text; all rows and columns stay.

    Of each line or template, the lines in the document with the smallest id stay,
    so nothing vanishes from the corpus. Blank lines and repeats within one
    document stay too. Adds ``n_dropped``, the number of lines removed,
    replacing an input column of that name. A text whose every line is removed
    becomes empty; a null text stays null. Rows with the same id, and all rows
    with a null id, count as one document.
    """
    text = F.col(quoted(text_col))
    drop = recurring_lines(docs, id_col, text_col).select(
        F.col("doc").alias("recurring doc"), F.col("print").alias("recurring print"), F.col("places").alias("recurring places"))
    joined = docs.join(drop, (_doc(id_col) == F.col("recurring doc")) & (F.xxhash64(text) == F.col("recurring print")), "left")
    parts, places = F.split(text, "\n"), F.col("recurring places")
    stay = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), places)
    shorter = F.transform(F.array(parts), lambda p: F.array_join(
        F.transform(stay, lambda i: F.get(p, i)), "\n"))[0]
    changed = F.when(places.isNull(), text).otherwise(shorter)
    columns = [changed.alias(c) if c.lower() == text_col.lower() else F.col(quoted(c))
               for c in docs.columns if c.lower() != "n_dropped"]
    dropped = F.when(places.isNull(), 0).otherwise(F.size(places)).cast("bigint")
    return joined.select(*columns, dropped.alias("n_dropped"))
