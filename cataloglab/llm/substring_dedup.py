"""Removing passages that repeat across documents, with sharded FM-indexes.

A passage repeats if any window of 13 consecutive words also occurs in a
document with a smaller id. Every window has an anchor, the smallest hash
among its runs of four words, so equal windows share an anchor wherever they
stand. Consecutive windows with one anchor form a segment.

Only segments whose anchor occurs in several documents go on. They are dealt
to shards by anchor and reduced to distinct texts, so a passage that many
documents share is indexed once. Each shard builds a compressed FM-index of
its segments and streams them through it: backward search gives the matching
statistics, and windows matched in full report the first document they are in.

A phrase in many documents has other words around it in each, so its anchor has
as many segments as documents. Such segments are cut into their windows, which
are dealt by their own hash, so no shard has to hold all segments of an anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cataloglab.llm.fm_index import FMIndex
from cataloglab.llm.text_blocks import WHITE_SPACE, Words, blocks, mixed, quoted, word_hashes
from cataloglab.session import checkpointed, ensure_shipped

WINDOW = 13
ANCHOR = 4                  # words hashed together when looking for an anchor
SHARD_TEXT = 32 << 20       # bytes of corpus text per shard
CROWDED = 1000              # distinct segments of an anchor that one shard takes
WORD = r"[^\x20\x09-\x0D]+"


def segments(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first word and number of windows of every segment."""
    hashes = word_hashes(words)
    size = min(ANCHOR, window)
    grams = hashes.copy()
    for k in range(1, size):
        grams[:-k] = grams[:-k] * np.uint64(3) + hashes[k:]
    grams = mixed(grams)
    least = grams.copy()
    for k in range(1, window - size + 1):
        least[:-k] = np.minimum(least[:-k], grams[k:])
    starts = np.arange(len(words))
    owner = np.searchsorted(words.first, starts, side="right") - 1
    inside = starts + window <= words.first[owner + 1]
    starts, owner, least = starts[inside], owner[inside], least[inside]
    if not len(starts):
        return least, starts, starts
    new = np.concatenate(([True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])))
    first = np.flatnonzero(new)
    return least[first], starts[first], np.diff(np.append(first, len(starts)))


def first_documents(texts: pa.Array, docs: np.ndarray, window: int) -> list[np.ndarray]:
    """For each window of each text, the smallest of ``docs`` whose text holds it."""
    words = Words(texts, WHITE_SPACE, lower=False)
    _, numbers = np.unique(word_hashes(words), return_inverse=True)
    ends = words.first[1:]
    text = np.insert(numbers + 1, ends, 0)
    index = FMIndex(text, window)
    owner = np.repeat(np.arange(len(docs)), words.counts() + 1)
    counts = words.counts() - window + 1
    begin = words.first[:-1] + np.arange(len(docs))
    windows = np.repeat(begin - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    # Windows match in full or not at all, so one with a word that occurs nowhere else matches nothing.
    single = np.concatenate(([0], np.cumsum(np.bincount(text)[text] == 1)))
    going = np.flatnonzero(single[windows + window] == single[windows])
    last = text[windows + window - 1]
    low, high = index.before[last], index.before[last + 1]
    for k in range(window - 2, -1, -1):
        low[going], high[going] = index.extend(text[windows[going] + k], low[going], high[going])
        # A single suffix left is the window's own: nothing else matches it.
        going = going[high[going] - low[going] > 1]
    found = docs[owner[windows]]
    # Windows have equal length, so their ranges are equal or apart.
    ranges, which = np.unique(low[going], return_inverse=True)
    stop = np.zeros(len(ranges), np.int64)
    stop[which] = high[going]
    if len(ranges):
        by_suffix = np.append(docs[owner[index.suffixes]], np.iinfo(np.int64).max)
        least = np.minimum.reduceat(by_suffix, np.stack((ranges, stop), axis=1).ravel())[::2]
        found[going] = least[which]
    return np.split(found, np.cumsum(counts)[:-1])


def crowded_anchors(distinct: DataFrame) -> DataFrame:
    """Anchors with more distinct segments than one shard should hold."""
    return distinct.groupBy("anchor").count().filter(F.col("count") > CROWDED).select("anchor")


def first_by_window(distinct: DataFrame, window: int) -> DataFrame:
    """What ``first_documents`` finds, with windows grouped by their hash."""
    hashes = F.transform(F.array(F.split("segment", " ")), lambda words: F.transform(
        F.sequence(F.lit(1), F.size(words) - window + 1), lambda k: F.xxhash64(F.slice(words, k, window))))[0]
    windows = checkpointed(distinct.select("segment id", "doc", F.posexplode(hashes).alias("at", "window")))
    # Stored, so that the join can split a window that many segments have.
    firsts = checkpointed(windows.groupBy("window").agg(F.min("doc").alias("first")))
    return (windows.join(firsts, "window").groupBy("segment id")
            .agg(F.array_sort(F.collect_list(F.struct("at", "first"))).alias("found"))
            .select("segment id", F.col("found.first").alias("firsts")))


def repeated_windows(texts: DataFrame, window: int, shards: int) -> DataFrame:
    """``print`` and the first words (``starts``) of windows that a document with
    a smaller id also has. Takes distinct texts: ``print``, ``doc`` and ``text``."""
    def anchors(batches):
        for batch in batches:
            for start, stop in blocks(batch.column(2)):
                words = Words(batch.column(2).slice(start, stop - start), WHITE_SPACE, lower=False)
                anchor, first, _ = segments(words, window)
                owner = np.searchsorted(words.first, first, side="right") - 1
                # Each text names an anchor once, so counting rows counts texts.
                _, once = np.unique(mixed(anchor + owner.astype(np.uint64)), return_index=True)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner[once] + start)),
                                                  pa.array(anchor[once].view(np.int64))], names=["print", "anchor"])

    def cut(batches):
        for batch in batches:
            for start, stop in blocks(batch.column(2)):
                words = Words(batch.column(2).slice(start, stop - start), WHITE_SPACE, lower=False)
                anchor, first, windows = segments(words, window)
                owner = np.searchsorted(words.first, first, side="right") - 1
                shared = batch.column(3).slice(start, stop - start)
                lists = shared.value_lengths().to_numpy()
                known = mixed(shared.flatten().to_numpy().view(np.uint64)
                              + np.repeat(np.arange(len(lists)), lists).astype(np.uint64))
                kept = np.isin(mixed(anchor + owner.astype(np.uint64)), known)
                anchor, first, windows, owner = (a[kept] for a in (anchor, first, windows, owner))
                data = words.data.tobytes()
                texts = [data[a:b].decode() for a, b in zip(words.starts[first].tolist(),
                                                            words.ends[first + windows + window - 2].tolist())]
                at = pa.array(owner + start)
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(at) for c in batch.columns[:2]), pa.array(anchor.view(np.int64)),
                     pa.array(first - words.first[owner], pa.int64()), pa.array(texts, pa.string())],
                    names=["print", "doc", "anchor", "start", "segment"])

    def search(table: pa.Table) -> pa.Table:
        found = first_documents(table.column("segment").combine_chunks(), table.column("doc").to_numpy(), window)
        return pa.table({"segment id": table.column("segment id"), "firsts": pa.array(found, pa.list_(pa.int64()))})

    # Every use of the texts takes the same columns, so that they are shuffled only once.
    marks = texts.mapInArrow(anchors, "print bigint, anchor bigint")
    several = marks.groupBy("anchor").count().filter("count > 1").select("anchor")
    shared = marks.join(several, "anchor").groupBy("print").agg(F.collect_list("anchor").alias("anchors"))
    cuts = checkpointed(
        texts.join(shared, "print").select("print", "doc", "text", "anchors")
        .mapInArrow(cut, "print bigint, doc bigint, anchor bigint, start bigint, segment string")
        .withColumn("segment id", F.xxhash64("segment")))
    distinct = checkpointed(cuts.groupBy("segment id", "anchor", "segment").agg(F.min("doc").alias("doc")))
    crowded = checkpointed(crowded_anchors(distinct))
    found = (distinct.join(crowded, "anchor", "left_anti")
             .withColumn("shard", F.pmod("anchor", F.lit(shards))).groupBy("shard")
             .applyInArrow(search, "`segment id` bigint, firsts array<bigint>")
             .union(first_by_window(distinct.join(crowded, "anchor", "left_semi"), window)))
    earlier = F.filter(F.sequence(F.lit(0), F.size("firsts") - 1), lambda k: F.get("firsts", k) < F.col("doc"))
    return (cuts.select("print", "doc", "start", "segment id").join(found, "segment id")
            .select("print", F.transform(earlier, lambda k: F.col("start") + k).alias("starts"))
            .filter(F.size("starts") > 0)
            .groupBy("print").agg(F.flatten(F.collect_list("starts")).alias("starts")))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, shard_text: int = SHARD_TEXT) -> DataFrame:
    """Each document's words without those inside repeated windows.

    Returns the id, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by single spaces. Words are split at ASCII white space and
    compared as they are. Windows are judged on the input, so the first
    document with a passage keeps it. Texts shorter than a window stay whole;
    a null text has no words. A null id comes before all others; rows with
    equal ids count as one document and do not take words from each other.
    """
    ensure_shipped(docs.sparkSession)
    text = F.col(quoted(text_col)).cast("string")
    rows = docs.select(F.coalesce(F.col(quoted(id_col)).cast("bigint"), F.lit(-(1 << 63))).alias("doc"),
                       F.xxhash64(text).alias("print"), text.alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Of equal texts the first goes through the search; the others repeat all of it.
    texts = rows.groupBy("print").agg(F.min("doc").alias("doc"), F.first("text").alias("text"))
    repeats = repeated_windows(texts, window, size // shard_text + 1)

    def remove(batches):
        for batch in batches:
            for start, stop in blocks(batch.column(2)):
                part = batch.slice(start, stop - start)
                words = Words(part.column(2), WHITE_SPACE, lower=False)
                edge = np.zeros(len(words) + 1, np.int64)
                lists = part.column(3)
                sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                at = lists.flatten().to_numpy() + np.repeat(words.first[:-1], sizes)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + window, -1)
                stay = np.cumsum(edge[:-1]) == 0
                # A word's bytes stay with the space behind it; the last space goes.
                data = words.data[np.repeat(stay, words.ends - words.starts + 1)].tobytes()
                lengths = words.sums((words.ends - words.starts + 1) * stay)
                ends = np.cumsum(lengths).tolist()
                kept = [data[a:max(a, b - 1)].decode() for a, b in zip([0, *ends], ends)]
                removed = part.column(1).to_numpy() - words.sums(stay.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    names=["doc", "n_words", "n_removed", "kept"])

    found = texts.join(repeats, "print", "left").select(
        "print", F.col("doc").alias("first"), "text", "starts",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_words"))
    # Documents meet their text where it already is, so it is not shuffled again.
    # A later copy of a text goes on without it: all its words are removed.
    whole = (F.col("doc") == F.col("first")) | (F.col("n_words") < window)
    return (rows.select("doc", "print").join(found, "print")
            .select("doc", "n_words", F.when(whole, F.col("text")).alias("text"),
                    F.when(whole, F.col("starts")).alias("starts"))
            .mapInArrow(remove, "doc bigint, n_words bigint, n_removed bigint, kept string")
            .select(F.when(F.col("doc") > -(1 << 63), F.col("doc")).alias(id_col), "n_words", "n_removed", "kept"))
