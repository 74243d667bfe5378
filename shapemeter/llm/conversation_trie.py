"""The prefix tree of conversations: which opening turns they share, and what sharing saves.

A node is a sequence of turns with which at least one conversation begins. The
tree is peeled from its greatest depth: conversations that end there are
merged, their last turn is stripped, and what is left is merged with the
conversations that end one turn earlier, up to the root. A node is found and
summed up at the same moment.

Conversations are sorted by their turns first, so each task peels a range of
neighbours, a slice at a time. Only the nodes on the way to a range's first and
last conversation can go on in another range. Those few are peeled once more
at the end.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shapemeter.llm.batches import text_slices
from shapemeter.llm.columns import text_of, word_count
from shapemeter.session import write_table

_STEP = 24  # bytes of a path per turn: 16 of a digest of role and text, 8 for the text's words
_NODE = ("key binary, parent binary, depth long, words long, conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) for every conversation: 24 bytes per turn, equal where role and text are.

    Turns are ordered by ``turn``, null first. A null role or text counts as
    empty, and rows without a conv_id belong to no conversation.
    ``conversations`` (conv_id) adds those that may have no turn.
    """
    role, text = text_of(turns, "role"), text_of(turns, "text")
    told = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    step = F.concat(F.left(told, F.lit(32)), F.lpad(F.hex(word_count(text)), 16, "0"))
    paths = (turns.where("conv_id is not null")
             .select(F.col("conv_id").cast("long"), F.struct("turn", step.alias("step")).alias("at"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
             .select("conv_id", F.unhex(F.array_join("at.step", "")).alias("path")))
    if conversations is None:
        return paths
    every = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    return every.join(paths, "conv_id", "left").select(
        "conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def node_key(path: Column) -> Column:
    """The key of the node where a conversation with this path ends."""
    return F.unhex(F.md5(path))


class _Node:
    """A node's sums so far, with the keys and last texts' words of the nodes above it by depth."""

    __slots__ = ("keys", "words", "conv", "convs", "children", "leaves", "saved")

    def __init__(self, keys, words, conv=None, convs=0, children=0, leaves=0, saved=0):
        self.keys, self.words = keys, words
        self.conv, self.convs, self.children, self.leaves, self.saved = conv, convs, children, leaves, saved

    def add(self, conv, convs, children, leaves, saved):
        if conv is not None:
            self.conv = conv if self.conv is None else min(self.conv, conv)
        self.convs += convs
        self.children += children
        self.leaves += leaves
        self.saved += saved

    def row(self, key, depth):
        return (key, self.keys[depth - 1] if depth else None, depth, self.words[depth], self.conv,
                self.convs, self.children, self.leaves, self.saved)


def _peel(levels, unfinished=frozenset()):
    """Rows of the nodes in ``levels`` from the greatest depth up, each merged into the one above.

    ``unfinished`` nodes stay in ``levels`` with what they have so far.
    """
    for depth in range(max(levels, default=-1), -1, -1):
        for key, node in list(levels[depth].items()):
            if depth:
                above = levels[depth - 1].setdefault(node.keys[depth - 1], _Node(node.keys, node.words))
            if key in unfinished:
                continue
            del levels[depth][key]
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.words[depth]
            if depth:
                above.add(node.conv, node.convs, 1, node.leaves, node.saved)
            yield node.row(key, depth)


def _table(rows, finished: bool) -> pa.RecordBatch:
    names = [part.split()[0] for part in _NODE.split(", ")]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 7]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [*[pa.array(c, t) for c, t in zip(columns, types)], pa.array([finished] * len(rows), pa.bool_())],
        [*names, "finished"])


def _peel_range(batches):
    """Peel conversations in the order of their paths, keeping the way to the first and the last."""
    levels, first = defaultdict(dict), None
    for batch in text_slices(batches, "path", chars=2_000_000):
        for path, conv, convs in zip(*(batch.column(c).to_pylist() for c in ("path", "conv_id", "n_convs"))):
            told = hashlib.md5()
            keys, words = [told.digest()], [0]
            for at in range(0, len(path), _STEP):
                told.update(path[at:at + _STEP])
                keys.append(told.digest())
                words.append(int.from_bytes(path[at + 16:at + _STEP], "big"))
            first = first or frozenset(keys)
            levels[len(keys) - 1].setdefault(keys[-1], _Node(keys, words)).add(conv, convs, 0, 0, 0)
        if len(batch):
            yield _table(list(_peel(levels, first.union(keys))), True)
    yield _table([node.row(key, depth) for depth in levels for key, node in levels[depth].items()], False)


def _peel_rest(parts: pd.DataFrame) -> pd.DataFrame:
    levels = defaultdict(dict)
    for key, parent, depth, words, conv, *sums in parts.itertuples(index=False):
        node = levels[depth].setdefault(key, _Node({depth - 1: parent}, {depth: words}))
        node.add(None if pd.isna(conv) else int(conv), *sums)
    return pd.DataFrame(list(_peel(levels)), columns=parts.columns)


def prefix_tree(paths: DataFrame) -> DataFrame:
    """One row per node of the tree of ``paths`` (conv_id, path), the textless root included.

    key and parent tell nodes apart. conv_id is the smallest conversation
    that begins with the node's turns, parent_conv_id its parent's; with depth
    each also names its node. n_convs counts those conversations, n_children the
    nodes one turn longer, n_leaves the childless nodes in the subtree (the node
    itself if it has no child). saved_tokens sums, over the subtree, the words of
    a node's last text times the conversations beyond the first that share it.

    Equal conversations are merged before they are sorted. The nodes peeled in
    the last, single task number twice the longest conversation's turns for
    each range. No conversations give no nodes.
    """
    distinct = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    ordered = distinct.repartitionByRange("path").sortWithinPartitions("path")
    parts = write_table(ordered.mapInArrow(_peel_range, _NODE + ", finished boolean"), "conversation_trie")
    rest = parts.where("not finished").drop("finished").groupBy(F.lit("rest")).applyInPandas(_peel_rest, _NODE)
    nodes = parts.where("finished").drop("finished").unionByName(rest)
    parents = nodes.where("n_children > 0").select(
        F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "key", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")


def ending_conversations(paths: DataFrame, together: int = 4096) -> DataFrame:
    """(key, place, conv_ids): the conversations that end at a node, comma-joined in rising order.

    A node has one row per ``together`` consecutive ids, numbered by place, so that
    one where very many conversations end isn't gathered in a single row.
    """
    return (paths.groupBy(node_key(F.col("path")).alias("key"),
                          F.floor(F.col("conv_id") / together).alias("place"))
            .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("conv_ids")))
