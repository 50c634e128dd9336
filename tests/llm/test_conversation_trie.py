"""The prefix trie on conversations made up for the tests, against a plain trie, with few turns to a shard."""

import hashlib
from collections import defaultdict

import numpy as np

from herdspark.llm import conversation_trie
from herdspark.llm.conversation_trie import SlotTable, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(convs):
    members = defaultdict(list)
    for c, turns in sorted(convs.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    found = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(1 for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below))
        ends = ",".join(str(c) for c in own if convs[c] == node)
        found.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children), leaves, saved,
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


def test_many_small_shards_and_a_very_long_conversation(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", 7)
    monkeypatch.setattr(conversation_trie, "IDS_AT_ONCE", 3)
    rng = np.random.default_rng(4)
    convs = {c: tuple(("user", str(rng.integers(2))) for _ in range(rng.integers(1, 6))) for c in range(40)}
    convs |= {50: tuple(("user", "0") for _ in range(90)), 51: tuple(("user", "0") for _ in range(60)) + (("user", "é"),)}
    rows = [(c, t, role, text, None) for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([(int(c), int(t), r, x, None) for c, t, r, x, _ in rows], SCHEMA)
    found = [tuple(r) for r in prefix_trie(turns).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(convs)


def test_odd_conversations(spark):
    rows = [(1, None, None, None), (1, 0, "user", "a"), (2, 0, None, ""), (2, 1, "user", "a"), (3, 5, "user", "a"), (3, 5, "user", "a"),
            (None, 1, "user", "lost"), (4, 1, "u", "sera"), (5, 1, "us", "era")]
    turns = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    convs = {1: (("", ""), ("user", "a")), 2: (("", ""), ("user", "a")), 3: (("user", "a"),) * 2,
             4: (("u", "sera"),), 5: (("us", "era"),), 9: ()}
    ids = spark.createDataFrame([(9,), (1,), (9,), (None,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie(turns, ids).collect()} == plain_trie(convs)
    only = prefix_trie(turns.where("false"), ids.where("conv_id = 9")).collect()
    assert {tuple(r) for r in only} == plain_trie({9: ()})
    assert prefix_trie(turns.where("false")).count() == 0


def test_every_digest_has_a_slot_of_its_own():
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(0, 2**63, (5000, 3)).astype(np.uint64), axis=0)
    table = SlotTable(keys[:4000])
    assert sorted(table.slots(keys[:4000]).tolist()) == list(range(4000))
    assert (table.slots(keys[4000:]) == -1).all()
