import hashlib
import random

import numpy as np

from sensorium.llm import prefixes


def plain_trie(conversations):
    """All nodes of the trie of {conv_id: [(role, text), ...]}, from every prefix of every conversation."""
    members = {}
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(c)
    children = {node: [other for other in members if len(other) == len(node) + 1 and other[:-1] == node] for node in members}

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    rows = []
    for node, convs in members.items():
        subtree = [*below(node)]
        saved = sum((len(members[u]) - 1) * len(u[-1][1].encode().split()) for u in subtree if u)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[u] for u in subtree)
        rows.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def trie(spark, conversations, shuffle=True):
    rows = [(c, i, role, text, 0, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, a string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, prefixes.conversation_trie(turns, ids).collect()), key=lambda r: r[:2])


def test_trie_matches_all_prefixes(spark):
    # Made-up turns of one to three words.
    random.seed(11)
    words = ["yes", "no", "why so", "tell me more"]
    for longest, ids in ((6, range(-30, 300)), (3, random.sample(range(10**12), 80))):
        conversations = {c: [(random.choice("ua"), random.choice(words)) for _ in range(random.randrange(longest))] for c in ids}
        conversations |= {10**13 + c: [("u", f"only {c}"), ("a", "yes")] for c in range(50)}
        assert trie(spark, conversations) == plain_trie(conversations)


def test_a_sketch_that_takes_all_for_shared_changes_nothing(spark, monkeypatch):
    conversations = {c: [("u", f"{c // 3}"), ("a", f"{c % 5} b"), ("u", "c")][: c % 4] for c in range(60)}
    monkeypatch.setattr(prefixes, "counters_met_twice", lambda rows, bits: np.full((2, 1 << bits - 3), 255, np.uint8))
    assert trie(spark, conversations) == plain_trie(conversations)


def test_the_sketch_never_calls_a_shared_prefix_single(spark):
    conversations = [(c, 0, "u", f"{c // 2}" if c < 100 else f"own {c}") for c in range(400)]
    rows = prefixes.screened(prefixes.prefix_rows(spark.createDataFrame(conversations, "conv_id long, turn int, role string, text string"))).collect()
    found = {r.conv_id: r.shared for r in rows if r.depth}
    assert all(found[c] for c in range(100)) and sum(found[c] for c in range(100, 400)) < 3
    assert all(r.shared for r in rows if not r.depth)


def test_odd_conversations(spark):
    # Made-up turns: missing order, roles and texts, repeated rows, no id, a very long text.
    rows = [(1, None, None, "a"), (1, 3, "u", None), (2, 1, "", "a"), (2, 2, "u", ""), (None, 1, "u", "a"), (3, 1, "u", "b " * 50_000), (3, 1, "u", "b " * 50_000)]
    found = prefixes.conversation_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    long = ("u", "b " * 50_000)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == plain_trie({1: [("", "a"), ("u", "")], 2: [("", "a"), ("u", "")], 3: [long, long]})
    assert prefixes.conversation_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
