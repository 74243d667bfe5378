"""Prefix tree and repair of conversations against plain Python, on made-up chats."""

import collections
import hashlib
import heapq
import itertools
import random

import pytest

from shapemeter.llm import conversation_repair, conversation_trie
from shapemeter.llm.digests import joined_digests

TURNS = "conv_id long, turn long, role string, text string, depth int"


def chats(spark, seed=0, conversations=60):
    """Made-up chats with common openings, copies, nulls, repeated turns, gaps and a long chat."""
    rng = random.Random(seed)
    rows = []
    for conv in range(conversations):
        turns = 60 if conv == 7 else rng.choice([1, 2, 2, 3, 4, 5, 6])
        for turn in range(turns):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"])
            text = rng.choice(["so it is.", "one two", "", None, " \t", "why?", "a b c"])
            if turn < 2 and rng.random() < 0.7:
                role, text = ("user", "assistant")[turn], "hello there."
            rows.append((conv, None if turn == 0 and conv % 9 == 0 else turn + (turn > 3), role, text, conv))
    rows += [(None, 1, "user", "lost", 0), (5, 90, "user", "again", 1), (5, 90, "user", "again", 1)]
    return spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in range(conversations + 3)],
                                                                      "conv_id long")


def by_conversation(turns, last):
    chat = collections.defaultdict(list)
    for r in turns.collect():
        if r.conv_id is not None:
            chat[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    return {c: chat[c] for c in range(last)}


@pytest.fixture
def many_ranges(spark):
    """Keep shuffle partitions apart, so that the tree is put together from several ranges."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_tree_matches_brute_force(spark, many_ranges):
    turns, ids = chats(spark)
    whole = {c: [t[2:] for t in sorted(chat)] for c, chat in by_conversation(turns, 63).items()}
    begins, ends = collections.defaultdict(list), collections.defaultdict(list)
    for c, chat in whole.items():
        for n in range(len(chat) + 1):
            begins[tuple(chat[:n])].append(c)
        ends[tuple(chat)].append(c)

    def below(node):
        return [n for n in begins if n[:len(node)] == node]

    want = set()
    for node, convs in begins.items():
        children = [n for n in below(node) if len(n) == len(node) + 1]
        leaves = [n for n in below(node) if not any(len(m) > len(n) for m in below(n))]
        saved = sum((len(begins[n]) - 1) * len(n[-1][1].split()) for n in below(node) if n)
        want.add((min(convs), len(node), min(begins[node[:-1]]) if node else None, len(convs), len(children),
                  len(leaves), saved))
    paths = conversation_trie.conversation_paths(turns, ids)
    got = conversation_trie.prefix_tree(paths).collect()
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    assert {tuple(r[c] for c in columns) for r in got} == want
    assert len(want) == len(got) == len({r.key for r in got})


def test_ids_of_ending_conversations_are_digested_in_order(spark):
    _, ids = chats(spark)
    turns = spark.createDataFrame([(c, 0, "user", "same", 0) for c in range(0, 60, 2)], TURNS)
    ends = conversation_trie.ending_conversations(conversation_trie.conversation_paths(turns, ids), together=7)
    got = {r.sha256 for r in joined_digests(ends, "key", "place", "conv_ids", ",").collect()}
    same, none = range(0, 60, 2), [*range(1, 60, 2), 60, 61, 62]
    assert got == {hashlib.sha256(",".join(map(str, sorted(c))).encode()).hexdigest() for c in (same, none)}


def test_no_conversations_give_no_nodes(spark):
    turns, ids = chats(spark)
    assert conversation_trie.prefix_tree(conversation_trie.conversation_paths(turns.limit(0))).count() == 0
    audits = conversation_repair.audit_conversations(turns.limit(0), ids)
    assert {(r.cost, r.audit) for r in audits.collect()} == {(0, "")}
    assert conversation_repair.repair_conversations(turns.limit(0), audits).count() == 0


def cheapest(turns):
    """(cost, edits) by a search over all edits, cheapest first and then by initials."""
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, place, last = heapq.heappop(waiting)
        if (place, last) in done:
            continue
        done.add((place, last))
        if place == len(turns) and last in ("", "a"):
            return cost, edits
        due = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 2, edits + "I", place, due))
        if place < len(turns):
            role, broken = turns[place].lower(), int(turns[place].isupper())
            heapq.heappush(waiting, (cost + 3, edits + "D", place + 1, last))
            if role != "-":
                heapq.heappush(waiting, (cost + 2 + broken, edits + "R", place + 1, due))
            if role == due or (role == "s" and not last):
                heapq.heappush(waiting, (cost + broken, edits + "K", place + 1, role))


def test_block_tables_find_the_first_cheapest_edits():
    short = ["".join(t) for n in range(5) for t in itertools.product("suaoUA-", repeat=n)]
    rng = random.Random(1)
    long = ["".join(rng.choice("suaoSUAO-") for _ in range(rng.randint(5, 40))) for _ in range(300)]
    for size in (1, 3):
        tables = conversation_repair.BlockTables(size)
        assert all(tables.repair(t) == cheapest(t) for t in short + long)


def test_repaired_conversations_have_no_fault_left(spark):
    turns, ids = chats(spark)
    audits = conversation_repair.audit_conversations(turns, ids)
    first = {r.conv_id: r for r in audits.collect()}
    assert set(first) == set(range(63)) and first[61].cost == 0
    chat = by_conversation(turns, 60)
    for c, r in first.items():
        seen, faults = set(), collections.Counter()
        for _, _, role, text in sorted(chat.get(c, [])):
            shown = text.strip(" \t\n\x0b\f\r")
            fault = ("blank" if not shown else "duplicate" if (role, text) in seen
                     else "truncated" if shown[-1] not in ".!?" else "none")
            faults[fault] += 1
            seen.add((role, text))
        assert (r.blank, r.duplicate, r.truncated) == tuple(
            faults[f] for f in ("blank", "duplicate", "truncated"))
    repaired = collections.defaultdict(list)
    for r in conversation_repair.repair_conversations(turns, audits).orderBy("conv_id", "place").collect():
        repaired[r.conv_id].append(r.role)
        assert len(repaired[r.conv_id]) == r.place
    for c, roles in repaired.items():
        roles = roles[roles[0] == "system":]
        assert roles and roles == ["user", "assistant"] * (len(roles) // 2)
    assert all(bool(set(r.audit) - {"D"}) == (c in repaired) for c, r in first.items())
