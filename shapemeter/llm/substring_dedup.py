"""Remove word passages that occur more than once anywhere in a corpus.

Repeated windows are found level by level, each level about twice as long as
the one before: only what occurs again at one length is extended to the next,
up to the full window. Below the full length, a window is stood for by the
shorter window in it with the lowest hash. Equal windows choose the same one,
so a small part of all short windows is counted and no repeat is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shapemeter.llm.batches import mix, text_slices, word_hashes, words
from shapemeter.llm.columns import text_of
from shapemeter.session import write_buckets, write_table

WINDOW = 35  # words
SHORTEST = 6  # words; shorter ones occur again in most texts
SLICE = 2_000_000  # characters worked on at a time


def levels(window: int) -> list[int]:
    """Window lengths from the first level to the full window."""
    lengths = [window]
    while lengths[0] >= 2 * SHORTEST:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _hashes(single: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the windows of ``length`` words, built by doubling."""
    size, hashes = 1, single
    while size < length and len(single) >= length:
        step = min(size, length - size)
        hashes = mix(hashes[:len(hashes) - step], hashes[step:])
        size += step
    return hashes if len(single) >= length else hashes[:0]


def _anchors(single: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(where each full window's lowest window of ``length`` words starts, the hashes of all such windows)."""
    hashes = _hashes(single, length)
    lowest = np.arange(len(hashes))
    size, wanted = 1, window - length + 1
    while size < wanted and len(lowest):
        step = min(size, wanted - size)
        left, right = lowest[:len(lowest) - step], lowest[step:]
        lowest = np.where(hashes[right] < hashes[left], right, left)
        size += step
    return lowest, hashes


def _owners(lists: pa.ListArray) -> np.ndarray:
    """Number of the row that each element of the lists is in."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())


def _candidates(batch: pa.RecordBatch, shorter: int | None, window: int):
    """(word hashes, number of each word's text, where texts begin, where the full windows start that may repeat).

    Those may whose anchor of ``shorter`` words is among the text's repeated ones.
    """
    codes, offsets, distinct = words(batch.column("text"))
    single = word_hashes(distinct)[codes] if distinct else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(batch)), np.diff(offsets))
    starts = np.arange(max(0, len(single) - window + 1))
    starts = starts[owner[starts] == owner[starts + window - 1]]
    if shorter:
        lowest, hashes = _anchors(single, shorter, window)
        again = batch.column("repeated")
        known = mix(again.flatten().to_numpy().view(np.uint64), _owners(again).astype(np.uint64))
        starts = starts[np.isin(mix(hashes[lowest[starts]], owner[starts].astype(np.uint64)), known)]
    return single, owner, offsets, starts


def _repeated_anchors(texts: DataFrame, shorter: int | None, length: int, window: int) -> DataFrame:
    """(key, repeated): each text's anchors of ``length`` words that occur again anywhere."""
    def choose(batches):
        for batch in text_slices(batches, chars=SLICE):
            single, owner, _, starts = _candidates(batch, shorter, window)
            lowest, hashes = _anchors(single, length, window)
            at = np.unique(lowest[starts])
            sizes = np.bincount(owner[at], minlength=len(batch))
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"),
                "anchors": pa.ListArray.from_arrays(ends, pa.array(hashes[at].view(np.int64)))})

    chosen = write_table(texts.mapInArrow(choose, "key long, anchors array<long>"), "repeated-passages")
    again = (chosen.select(F.explode("anchors").alias("anchor")).groupBy("anchor")
             .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    return (chosen.select("key", F.explode(F.array_distinct("anchors")).alias("anchor")).join(again, "anchor")
            .groupBy("key").agg(F.collect_list("anchor").alias("repeated")))


def _repeated_windows(texts: DataFrame, shorter: int | None, window: int) -> DataFrame:
    """(key, runs): where each text's repeated full windows start.

    A run is a number: the first start times 2^32, plus how many starts follow one another.
    """
    def extend(batches):
        for batch in text_slices(batches, chars=SLICE):
            single, owner, offsets, starts = _candidates(batch, shorter, window)
            full = _hashes(single, window)[starts]
            # What repeats within the slice is known to. One of each goes on to be compared with
            # other slices, so a common passage sends one row from each; the rest go as runs.
            _, first, inverse, counts = np.unique(full, return_index=True, return_inverse=True, return_counts=True)
            settled = counts[inverse] > 1
            rest = np.ones(len(full), bool)
            rest[first] = False
            more = starts[rest]
            new = np.flatnonzero(np.diff(more, prepend=-2) != 1)
            new = np.union1d(new, np.flatnonzero(np.diff(owner[more], prepend=-1))).astype(np.int64)
            sizes = np.diff(np.append(new, len(more)))
            at = np.concatenate([starts[first], more[new]])
            runs = ((at - offsets[owner[at]]) << 32) + np.concatenate([np.ones(len(first), np.int64), sizes])
            keys = batch.column("key").to_numpy()[owner[at]]
            alone = mix(keys[len(first):].astype(np.uint64), runs[len(first):].astype(np.uint64))
            table = pa.RecordBatch.from_pydict({
                "window": np.concatenate([full[first], alone]).view(np.int64), "key": keys, "run": runs,
                "settled": np.concatenate([settled[first], np.ones(len(new), bool)])})
            yield from (table.slice(i, 50_000) for i in range(0, len(table), 50_000))

    windows = texts.mapInArrow(extend, "window long, key long, run long, settled boolean")
    times = F.count(F.lit(1)).over(Window.partitionBy("window"))
    return (windows.withColumn("times", times).where("settled or times > 1")
            .groupBy("key").agg(F.collect_list("run").alias("runs")))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """One row per document: what is left without the words of repeated windows.

    A window is ``window`` consecutive words of one document, and repeated if
    the same words also start anywhere else, in the same document or another.
    All copies are removed, the first as well; windows are judged on the
    input. Words are separated by ASCII white space and compared unchanged.
    Null and empty texts have no words, texts shorter than a window stay
    whole, repeated rows remove each other, null ids pass through, and other
    columns are never read.

    Columns: doc_id, n_words, n_removed, kept (words joined by one space).
    """
    if window < 2:
        raise ValueError("a window needs two words at least")

    def remove(batches):
        for batch in text_slices(batches, chars=SLICE):
            codes, offsets, distinct = words(batch.column("text"))
            runs = batch.column("runs")
            run = runs.flatten().to_numpy()
            at = (run >> 32) + offsets[_owners(runs)]
            change = np.zeros(len(codes) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + (run & 0xFFFFFFFF) - 1 + window, -1)
            stays = np.cumsum(change)[:len(codes)] == 0
            left = np.concatenate([[0], np.cumsum(stays)])[offsets]
            kept = pa.array(distinct, pa.string()).take(pa.array(codes[stays]))
            joined = pc.binary_join(
                pa.ListArray.from_arrays(pa.array(left, pa.int32()), kept), " ")
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets) - np.diff(left), "kept": joined})

    texts = write_buckets(docs.select(
        F.monotonically_increasing_id().alias("key"), docs[id_column].cast("long").alias("doc_id"),
        text_of(docs, text_column).alias("text")), "repeated-passages", "key")
    *lengths, _ = levels(window)
    candidates, shorter = texts.select("key", "text"), None
    for length in lengths:
        repeated = _repeated_anchors(candidates, shorter, length, window)
        candidates, shorter = texts.select("key", "text").join(repeated, "key"), length
    runs = write_table(_repeated_windows(candidates, shorter, window), "repeated-passages")
    return (texts.join(runs, "key", "left").select("doc_id", "text", "runs")
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string"))
