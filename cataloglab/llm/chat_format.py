"""Chat formatting with rotating perspectives.

A dialogue among several speakers gives one training text per speaker: that
speaker's messages become the assistant's, everyone else becomes a named
user, and the loss mask covers the assistant's messages alone. System
messages keep their role in every perspective.

Texts come in parts of up to 64 messages. Nearly every dialogue is one part;
a very long one is spread over as many rows as it needs, and its parts put
together in order are the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cataloglab.llm.text_blocks import quoted
from cataloglab.session import checkpointed

PART_MESSAGES = 64
START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"


def message_parts(turns: DataFrame, part_messages: int = PART_MESSAGES) -> DataFrame:
    """Dialogues as parts of consecutive messages: ``talk``, ``part``, ``messages``.

    Takes ``talk`` (a struct), ``turn``, ``name`` and ``text``. Messages are
    numbered by a sort over all partitions: a number is the place within the
    partition plus the messages of earlier partitions, so that no task holds a
    dialogue as a whole.
    """
    ranged = checkpointed(
        turns.withColumn("row", F.monotonically_increasing_id())
        .repartitionByRange("talk", "turn", "name", "text", "row")
        .withColumn("range", F.spark_partition_id()))
    within = Window.partitionBy("talk", "range").orderBy("turn", "name", "text", "row")
    earlier = Window.partitionBy("talk").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (ranged.groupBy("talk", "range").agg(F.count("*").alias("n"))
             .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n"))
    numbered = (ranged.withColumn("place", F.row_number().over(within)).join(sizes, ["talk", "range"])
                .withColumn("place", F.col("before") + F.col("place") - 1))
    return (numbered.groupBy("talk", F.floor(F.col("place") / part_messages).alias("part"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "name", "text"))).alias("messages")))


def _header(message: Column, speaker: Column) -> Column:
    name = message["name"]
    plain = F.regexp_replace(name, r"[\s<>|]+", " ")
    return F.concat(F.lit(START), F.when(name == SYSTEM, SYSTEM).when(name == speaker, "assistant")
                    .otherwise(F.concat(F.lit("user name="), plain)), F.lit("\n"))


def _plain_text(text: Column) -> Column:
    """A message whose own markers cannot end it or begin another's."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                        role_col: str = "role", text_col: str = "text",
                        part_messages: int = PART_MESSAGES) -> DataFrame:
    """One text per dialogue and participant, in parts.

    Returns the conversation id, ``speaker`` (who is the assistant), ``part``
    (from 0), ``n_messages``, ``text`` and ``spans``: for each message the
    character positions ``start`` and ``stop`` of its content in the text, its
    speaker's ``name``, and ``train``, true where the loss applies. The end
    marker after an assistant's message is part of its span.

    Messages are in order of turn, nulls first; equal turns by speaker, then
    text. A null or blank speaker is ``unknown`` and takes part like any
    other; a null text is empty, and markers within a text lose their bars, so
    that it cannot pose as another speaker. Repeated rows are repeated messages. Messages
    with a null conversation id form one dialogue. A dialogue of system
    messages alone gives one text with a null speaker and nothing to train on.
    Other columns are ignored.
    """
    name = F.trim(F.col(quoted(role_col)).cast("string"))
    source = turns.select(
        F.struct(F.col(quoted(conv_col)).alias("id")).alias("talk"),
        F.col(quoted(turn_col)).alias("turn"),
        F.when(F.coalesce(name, F.lit("")) == "", UNKNOWN).otherwise(name).alias("name"),
        F.coalesce(_plain_text(F.col(quoted(text_col))), F.lit("")).alias("text"))
    parts = checkpointed(message_parts(source, part_messages))
    speakers = (parts.select("talk", F.explode(F.array_distinct(F.transform(
        "messages", lambda m: m["name"]))).alias("speaker"))
        .filter(F.col("speaker") != SYSTEM).distinct())
    seen = parts.join(speakers, "talk", "left")

    speaker = F.col("speaker")
    tail = F.lit(END)
    pieces = F.transform("messages", lambda m: F.struct(
        F.length(_header(m, speaker)).alias("head"),
        (F.length(m["text"]) + len(END)).alias("body"), m["name"].alias("name"),
        F.concat(_header(m, speaker), m["text"], tail, F.lit("\n")).alias("written")))
    none = F.array().cast("array<struct<start:int,stop:int,name:string,train:boolean>>")

    def add(done: Column, p: Column) -> Column:
        start = done["at"] + p["head"]
        span = F.struct(start.alias("start"), (start + p["body"]).alias("stop"), p["name"].alias("name"),
                        F.coalesce(p["name"] == speaker, F.lit(False)).alias("train"))
        return F.struct((start + p["body"] + 1).alias("at"),
                        F.concat(done["spans"], F.array(span)).alias("spans"))

    rendered = seen.withColumn("pieces", pieces)
    return rendered.select(
        F.col("talk.id").alias(conv_col), "speaker", "part", F.size("messages").alias("n_messages"),
        F.array_join(F.transform("pieces", lambda p: p["written"]), "").alias("text"),
        F.aggregate("pieces", F.struct(F.lit(0).alias("at"), none.alias("spans")), add,
                    lambda done: done["spans"]).alias("spans"))
