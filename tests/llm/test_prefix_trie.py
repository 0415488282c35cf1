"""The trie of made-up conversations against one built in plain Python."""

import hashlib
import random
from collections import defaultdict

from basketry.llm import prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(turns, ids):
    """The rows of the trie, node by node, from (conv_id, turn, role, text)."""
    spoken = defaultdict(list)
    for conv, turn, role, text in turns:
        spoken[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(ids):
        path = tuple(turn[2:] for turn in sorted(spoken[conv]))
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(longer[:-1] == other for longer in members if longer)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        rows.append((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children), len(leaves), saved, digest))
    return sorted(rows, key=str)


def trie_of(spark, turns, ids=None):
    table = spark.createDataFrame([(*turn, "extra") for turn in turns], COLUMNS)
    known = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(map(tuple, prefix_trie.prefix_trie(table, known).collect()), key=str)


def test_trie_equals_plain_python(spark):
    draw = random.Random(3)
    turns = [(c, t, draw.choice(["user", "assistant", None]), draw.choice(["yes", "no", "", None, "é🙂"])) for c in range(60) for t in range(draw.choice([1, 3, 4, 5, 8, 9]))]
    turns += [(c, t, "user", "same") for c in range(100, 140) for t in range(9)]  # copies of one conversation
    turns += [(200, t, "user", "x" * 30_000 if t == 20 else str(t % 3)) for t in range(40)]
    turns += [(201, None, "user", "b"), (201, None, "user", "b"), (201, 0, "a", "c"), (201, 0, "b", "c"), (-5, 0, "user", "same")]
    ids = {turn[0] for turn in turns} | {300, 301}
    assert trie_of(spark, turns, ids) == plain_trie(turns, ids)


def test_id_hash_goes_on_over_several_parts(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_PER_PART", 7)
    turns = [(c, 0, "user", "hello") for c in range(1, 100, 3)]
    assert trie_of(spark, turns) == plain_trie(turns, {turn[0] for turn in turns})


def test_rows_without_conversation_and_empty_tables(spark):
    assert trie_of(spark, []) == []
    assert trie_of(spark, [(None, 0, "user", "a")]) == []
    assert trie_of(spark, [], [4, 2]) == plain_trie([], {2, 4})
