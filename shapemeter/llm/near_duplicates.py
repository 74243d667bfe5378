"""Find near-duplicate documents by the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands, and documents that agree on any band
are candidates. All pairs of a band are compared by bit sketches of their
signatures, which part documents that share a passage only. What stays
connected is a group, and every pair of a group is verified on the full n-gram
sets. Large bands and groups are compared in pairs of blocks, so that no task
holds a whole one, and only counts and spanning links leave a task, never all
pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapemeter.llm.batches import mix, text_slices, word_hashes, words
from shapemeter.llm.columns import text_of
from shapemeter.llm.graph import components
from shapemeter.session import write_table

NGRAM = 5  # words
SIMILARITY = 0.8
RECALL = 0.9995  # chance that a pair at the limit of similarity becomes a candidate
MAX_HASHES = 100
BLOCK = 256  # documents
SKETCH_BITS = 6  # of each hash of the signature
SKETCH_SLACK = 0.3  # how far below the limit the similarity of two sketches may be


def _row_key(docs: DataFrame, id_column: str, text_column: str) -> Column:
    return F.xxhash64(docs[id_column].cast("long"), text_of(docs, text_column))


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL,
                 max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest rows, which give the fewest false candidates, whose bands
    reach ``recall`` at ``similarity`` with at most ``max_hashes`` hashes."""
    best = None
    for rows in range(1, max_hashes + 1):
        chance = similarity ** rows
        bands = 1 if chance >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - chance))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("max_hashes is too small for this recall")
    return best


def _ngram_sets(texts: pa.Array, n: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): each text's distinct word n-grams in ascending order.

    A text of fewer than ``n`` words has all its words as its only n-gram, and
    one without words has none.
    """
    codes, offsets, distinct = words(texts)
    grams = word_hashes(distinct)[codes] if distinct else np.zeros(0, np.uint64)
    sizes = np.diff(offsets)
    single = grams
    for k in range(1, n):
        if len(grams) > 1:
            grams = mix(grams[:-1], single[k:])
    counts = np.where(sizes >= n, sizes - n + 1, sizes > 0).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), counts)
    at = np.repeat(offsets[:-1], counts) + np.arange(counts.sum()) - np.repeat(
        np.cumsum(counts) - counts, counts)
    found = np.zeros(len(at), np.uint64)
    full = sizes[owner] >= n
    found[full] = grams[at[full]]
    for i in np.flatnonzero(~full):
        value = np.uint64(0)
        for word in single[at[i]:at[i] + sizes[owner[i]]]:
            value = mix(np.array([value]), np.array([word]))[0]
        found[i] = value
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(sizes) + 1))


def _set_keys(sets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit key for each non-empty set."""
    spread = mix(sets, sets ^ np.uint64(0x94D049BB133111EB))
    return np.add.reduceat(spread, offsets[:-1]).view(np.int64)


def _signatures(similarity: float, recall: float):
    bands, rows = choose_bands(similarity, recall)
    longs = -(-bands * rows * SKETCH_BITS // 64)
    factors = np.random.default_rng(5).integers(1, 2**63, bands * rows, dtype=np.uint64) * 2 + 1

    def sign(batches):
        for batch in text_slices(batches, chars=2_000_000):
            sets, offsets = _ngram_sets(batch.column("text"))
            some = np.diff(offsets) > 0
            starts = offsets[:-1][some]
            keys = np.zeros(len(some), np.int64)
            band = np.zeros((int(some.sum()), bands), np.uint64)
            bits = np.zeros((len(starts), longs * 64), np.uint8)
            if some.any():
                keys[some] = _set_keys(sets, np.append(starts, len(sets)))
                for b in range(bands):
                    value = np.full(len(starts), b, np.uint64)
                    for i in range(b * rows, (b + 1) * rows):
                        least = np.minimum.reduceat(sets * factors[i], starts)
                        value = mix(value, least)
                        place = np.arange(SKETCH_BITS, dtype=np.uint64)
                        bits[:, i * SKETCH_BITS:(i + 1) * SKETCH_BITS] = (
                            mix(least, least)[:, None] >> place) & np.uint64(1)
                    band[:, b] = value
            ends = np.concatenate([[0], np.cumsum(some)])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "key": batch.column("key"),
                "node": pa.array(keys, mask=~some),
                "bands": pa.ListArray.from_arrays(pa.array(ends * bands, pa.int32()),
                                                  pa.array(band.ravel().view(np.int64))),
                "sketch": pa.ListArray.from_arrays(pa.array(ends * longs, pa.int32()), pa.array(
                    np.packbits(bits, axis=1).ravel().view(np.int64)))})
    return sign


def _link_sketches(most: int):
    """Link the documents of each task whose sketches differ in ``most`` bits at most."""
    def links(parts):
        table = pa.Table.from_batches(parts).combine_chunks()
        task, node = (table[c].to_numpy() for c in ("task", "node"))
        sketch = table["sketch"].combine_chunks().flatten().to_numpy().reshape(len(task), -1)
        root = np.arange(len(task))
        at, step = root, 1
        while True:  # every row meets the next row of its task, then the one after, and so on
            at = at[at + step < len(task)]
            at = at[task[at + step] == task[at]]
            if not len(at):
                break
            differ = np.bitwise_count((sketch[at] ^ sketch[at + step]).view(np.uint64)).sum(1)
            a = at[differ <= most]
            b = a + step
            while len(a):  # join the two trees of each link at their lower root
                low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
                apart = low < high
                a, b = a[apart], b[apart]
                np.minimum.at(root, high[apart], low[apart])
                while (root[root] != root).any():
                    root = root[root]
            step += 1
        linked = root < np.arange(len(root))
        return pa.RecordBatch.from_pydict({"a": node[root[linked]], "b": node[linked]})

    def link(batches):
        waiting: list = []
        for batch in batches:
            if not len(batch):
                continue
            task = batch.column("task").to_numpy()
            last = int(np.searchsorted(task, task[-1]))  # this task may go on in the next batch
            if last:
                yield links([*waiting, batch.slice(0, last)])
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield links(waiting)
    return link


def _deal(members: DataFrame, group: str) -> DataFrame:
    """Add the ``task`` of each pair of blocks that a member takes part in, and its ``side`` there.

    ``members`` has the number of ``blocks`` of its group; a pair of a block with itself has side 0.
    """
    own, other = F.pmod(F.xxhash64("node"), "blocks"), F.col("other")
    return (members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("task", F.xxhash64(group, F.least(own, other), F.greatest(own, other)))
            .withColumn("side", F.signum(own - other).cast("int")).drop("blocks", "other"))


def _compare(similarity: float):
    """Compare the documents of each group, which arrive sorted by group."""
    def links(ids, sides, copies, sets):
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        owner = np.repeat(np.arange(len(sets)), sizes)
        grams, column = np.unique(np.concatenate(sets), return_inverse=True)
        shared = np.bincount(column) > 1
        column = np.where(shared[column], np.cumsum(shared)[column] - 1, -1)
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(shared.sum()), 4096):
            part = (column >= start) & (column < start + 4096)
            matrix = np.zeros((len(sets), 4096), np.float32)
            matrix[owner[part], column[part] - start] = 1
            common += matrix @ matrix.T
        linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
        np.fill_diagonal(linked, False)
        if sides[0]:  # two blocks: pairs inside a block are compared elsewhere
            linked &= sides[:, None] != sides
        root = np.arange(len(ids))
        while True:  # the lowest linked position spreads until nothing changes
            lower = np.minimum(root, np.where(linked, root, len(ids)).min(1, initial=len(ids)))
            if (lower == root).all():
                break
            root = lower[lower]
        return ids, ids[root], linked @ copies

    def compare(batches):
        waiting: list = []
        current = None

        def result():
            ids, roots, counts = links(np.array([w[0] for w in waiting]),
                                       np.array([w[1] for w in waiting]),
                                       np.array([w[2] for w in waiting]), [w[3] for w in waiting])
            return pa.RecordBatch.from_pydict({"a": ids, "b": roots, "links": counts})

        for batch in batches:
            flat = batch.column("grams").flatten().to_numpy()
            ends = np.cumsum(np.concatenate([[0], batch.column("grams").value_lengths().to_numpy()]))
            head = [batch.column(c).to_pylist() for c in ("task", "node", "side", "copies")]
            for i, (task, node, side, copies) in enumerate(zip(*head)):
                if task != current and waiting:
                    yield result()
                    waiting = []
                current = task
                if waiting and waiting[-1][0] == node:  # a repeated row
                    continue
                waiting.append((node, side, copies, flat[ends[i]:ends[i + 1]].copy()))
        if waiting:
            yield result()
    return compare


def _classes(docs: DataFrame, similarity: float, recall: float, id_column: str,
             text_column: str) -> DataFrame:
    """The rows of :func:`near_duplicates` with the ``key`` of each row's id and text, and the
    ``root`` of its class, which is null for texts without words."""
    def written(table: DataFrame) -> DataFrame:
        return write_table(table, "near-duplicates")

    texts = docs.select(docs[id_column].cast("long").alias("doc_id"),
                        text_of(docs, text_column).alias("text"),
                        _row_key(docs, id_column, text_column).alias("key"))
    signed = written(texts.mapInArrow(
        _signatures(similarity, recall),
        "doc_id long, key long, node long, bands array<long>, sketch array<long>"))
    # Documents with equal sets have equal bands and sketches; any of them stands for all.
    nodes = written(signed.where("node is not null").groupBy("node")
                    .agg(F.min("doc_id").alias("first"), F.min("key").alias("key"),
                         F.count(F.lit(1)).alias("copies"),
                         F.first("bands").alias("bands"), F.first("sketch").alias("sketch")))
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")
    bands = nodes.select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(blocks, F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    total = math.prod(choose_bands(similarity, recall)) * SKETCH_BITS
    most = math.floor(total * (1 - similarity + SKETCH_SLACK) / 2 + 1e-6)
    near = (_deal(bands.join(shared, "band").join(nodes.select("node", "sketch"), "node"), "band")
            .select("task", "node", "sketch").repartition("task").sortWithinPartitions("task", "node")
            .mapInArrow(_link_sketches(most), "a long, b long"))
    groups = written(components(near))
    members = (groups.join(groups.groupBy("root").agg(blocks), "root")
               .join(nodes.select("node", "key", "copies"), "node"))

    def sets(batches):
        for batch in text_slices(batches, chars=2_000_000):
            grams, offsets = _ngram_sets(batch.column("text"))
            keys = _set_keys(grams, offsets)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("node", "copies", "root", "blocks")),
                 pa.array(keys), pa.ListArray.from_arrays(
                     pa.array(offsets, pa.int32()), pa.array(grams.view(np.int64)))],
                names=["node", "copies", "root", "blocks", "found", "grams"])

    candidates = (texts.join(members, "key")
                  .where("text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
                  .select("text", "node", "copies", "root", "blocks")
                  .mapInArrow(sets, "node long, copies long, root long, blocks long, "
                                    "found long, grams array<long>")
                  .where("found = node"))
    paired = _deal(candidates, "root").select("task", "node", "side", "copies", "grams")
    compared = written(paired.repartition("task").sortWithinPartitions("task", "node")
                       .mapInArrow(_compare(similarity), "a long, b long, links long"))
    linked = compared.groupBy("a").agg(F.sum("links").alias("links"))
    classes = components(compared.select("a", "b"))
    named = written(
        nodes.join(linked, nodes["node"] == linked["a"], "left")
        .join(classes.withColumnRenamed("node", "__node"), nodes["node"] == F.col("__node"), "left")
        .select("node", "first", "copies", F.coalesce("root", "node").alias("root"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    whole = named.groupBy("root").agg(F.min("first").alias("class_id"),
                                      F.sum("copies").alias("class_size"))
    labels = written(named.join(whole, "root").select("node", "root", "class_id", "class_size", "n_links"))
    return (signed.select("doc_id", "key", "node").join(labels, "node", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("class_size", F.lit(1)).alias("class_size"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"), "key", "root"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its near-duplicate class and how many documents it is similar to.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word sequences is at least ``similarity``; words are separated by
    ASCII white space and otherwise compared as they are. A class holds all
    documents connected by links and is named by its smallest doc_id.
    Documents with equal sets are one node of the graph, so copies are not
    compared with each other, but they count as links. Texts of fewer than
    five words are linked to those with the same words; texts without words
    and null texts have no links and are classes of their own. Repeated rows
    count as copies, null ids keep their row; other columns are never read.

    Columns: doc_id, class_id, class_size, n_links.
    """
    return (_classes(docs, similarity, recall, id_column, text_column)
            .select("doc_id", "class_id", "class_size", "n_links"))


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """The document that names each near-duplicate class, with all its columns.

    Rows are matched by id and text together, so ids may be shared or null.
    """
    keep = (_classes(docs, similarity, RECALL, id_column, text_column)
            .where(F.col("doc_id").eqNullSafe(F.col("class_id")))
            .groupBy(F.coalesce("root", "key")).agg(F.min("key").alias("__keep")))
    return docs.join(keep, _row_key(docs, id_column, text_column) == F.col("__keep"), "left_semi")
