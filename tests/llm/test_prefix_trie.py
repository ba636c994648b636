"""The prefix trie against a trie built from Python dictionaries."""

import hashlib
import random
from collections import defaultdict

import pytest

from payflow.llm.prefix_trie import prefix_trie, sums_to_end


def trie_by_hand(turns, ids):
    """Nodes of the trie; `turns` has (conv_id, turn, role, text) with distinct turns."""
    whole = {c: [] for c in ids}
    for conv, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        whole.setdefault(conv, []).append((role or "", text or ""))
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(whole):
        for depth in range(len(whole[conv]) + 1):
            members[tuple(whole[conv][:depth])].append(conv)
    for path in members:
        if path:
            children[path[:-1]].add(path)

    def totals(path):
        below = [totals(c) for c in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        return sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below)

    for path, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(whole[c]) == len(path))
        yield (convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), len(children[path]), *totals(path), hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("most_here", [5, 1 << 16])
def test_equals_a_trie_in_memory(spark, most_here):
    # Invented turns with few different texts, so that conversations share openings; one opening is very common.
    chance = random.Random(3)
    turns = [(c, None if t == 0 else t * 10, chance.choice(["user", None]) if c % 3 else "user", "héllo" if c % 3 == 0 and t < 3 else chance.choice(["a", "bb", "", None]))
             for c in range(0, 120) for t in range(chance.randrange(7))]
    turns += [(500, t, "user", "long") for t in range(60)]
    rows = spark.createDataFrame([(*t, t[0]) for t in turns] + [(None, 1, "user", "lost", 0)], "conv_id long, turn long, role string, text string, node long")
    ids = spark.createDataFrame([(i,) for i in [*range(120), 700, 700]], "conv_id long")
    got = prefix_trie(rows.repartition(5), ids, most_here).collect()
    assert sorted(map(tuple, got), key=str) == sorted(trie_by_hand(turns, [*range(120), 700]), key=str)


def test_conversations_without_turns_make_a_root(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(9,), (4,)], "conv_id long")
    assert [tuple(r) for r in prefix_trie(none, ids).collect()] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,9").hexdigest())]
    assert prefix_trie(none).collect() == []


def test_list_ranking_sums_from_each_arc_to_the_end(spark):
    order = random.Random(4).sample(range(1000), 400)
    rows = [(a, b, a % 2, a) for a, b in zip(order, [*order[1:], None])]
    arcs = spark.createDataFrame(sorted(rows), "arc long, next long, leaves long, saved long")
    got = {r.arc: (r.leaves, r.saved) for r in sums_to_end(arcs, gap=4, most_here=10).collect()}
    assert got == {a: (sum(x % 2 for x in order[i:]), sum(order[i:])) for i, a in enumerate(order)}
