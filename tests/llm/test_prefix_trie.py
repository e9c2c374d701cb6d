import hashlib
import random
from collections import defaultdict

from eventrules.llm.prefix_trie import ZFastTrie, prefix_trie, two_fattest

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every prefix with its figures, worked out one by one."""
    members = defaultdict(list)
    for conversation, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conversation)
    rows = set()
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        has_child = {n[:-1] for n in members if n}
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        rows.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(n) == len(node) + 1 for n in below), sum(n not in has_child for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


def test_trie_equals_counting_every_prefix(spark):
    rng = random.Random(5)
    made = {c: [(rng.choice("ua"), rng.choice(["x", "yes", "né"])) for _ in range(rng.choice([0, 1, 2, 3, 9, 40]))]
            for c in range(150)}
    made |= {c: made[9] for c in range(150, 190)}  # copies, and one that goes on after their end
    made[190] = made[9] + [("u", "")]
    rows = [(c, i, role, text, "own") for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 0, "u", "no id", None)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    for block in (200_000, 20):
        got = prefix_trie(turns, ids, block=block).collect()
        assert len(got) == len({tuple(r) for r in got})
        assert {tuple(r) for r in got} == plain_trie(made)


def test_nulls_and_empty_tables(spark):
    rows = [(1, None, None, None, None), (1, 0, "u", "b", None), (2, 5, "", "", None), (2, 6, "u", "b", None)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA))
    assert [(r["depth"], r["n_convs"], r["saved_tokens"]) for r in got.orderBy("depth").collect()] == [
        (0, 2, 1), (1, 2, 1), (2, 2, 1)
    ]
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_exit_node_is_where_a_walk_from_the_root_ends():
    rng = random.Random(7)
    trie, seen = ZFastTrie(), set()
    for _ in range(400):
        text = "".join(rng.choice("ab") for _ in range(rng.choice([1, 3, 8, 30])))
        keys = [text[:d].encode() for d in range(len(text) + 1)]
        above, node = trie.exit_node(keys)
        shared = max((d for s in seen for d in range(len(keys)) if s[:d] == text[:d]), default=0)
        assert above.end <= shared <= max(node.end, above.end)
        assert above is trie.root or above.keys[above.end].decode() == text[: above.end]
        trie.insert(keys, [0] * len(keys), 0, 1)
        seen.add(text)
    assert two_fattest(4, 7) == 6 and two_fattest(3, 9) == 8 and two_fattest(0, 1) == 1
