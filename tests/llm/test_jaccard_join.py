"""The shingle join against comparing all pairs."""

import random

from eventrules.llm import jaccard_join


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_all_pairs(rows, percent=80):
    """Component of each row, by comparing every pair."""
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    groups = {}
    for (key, _), x in zip(rows, label):
        groups.setdefault(x, []).append(key)
    return [min((k for k in groups[x] if k is not None), default=None) for x in label]


def test_components_equal_all_pairs(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    rows = []
    for _ in range(12):  # made-up texts with copies that differ in more and more words
        base = rng.choices(vocabulary, k=rng.choice([6, 12, 60, 150]))
        for edits in range(rng.choice([1, 3, 25])):
            words = list(base)
            for _ in range(edits // 3):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(words) + (f" {passage}" if rng.random() < 0.2 else "")))
    rows += [(900, passage), (901, passage.upper()), (902, None), (903, " \n"), (904, "one two"), (905, "One  two"), (906, "one two three")]
    rows += [(2, rows[2][1]), (3, "an id that comes twice"), (None, passage), (None, "alone and without an id here")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n_shingles int")
    for most in (1, 3):
        found = jaccard_join.near_duplicates(docs, most_matches=most, verifying=1.0, sketch_bits=8).collect()
        got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in found)
        want = sorted((str(i), len(shingles(t)), str(c)) for (i, t), c in zip(rows, by_all_pairs(rows)))
        assert got == want


def test_tasks_keep_few_words():
    known = jaccard_join.known_words()
    jaccard_join.shingle_set(" ".join(map(str, range(120_000))), 5, known)
    assert len(known) <= 50_000


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.near_duplicates(docs).count() == 0


def test_labels_of_frequent_and_rare_keys(spark):
    keys = ["hot"] * 3_000 + [f"k{i}" for i in range(2_000)] + [None] * 500 + ["unlabelled"] * 400
    labels = {"hot": 0} | {f"k{i}": i for i in range(1, 2_000)}
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, key string")
    got = jaccard_join.labelled(rows, spark.createDataFrame(list(labels.items()), "key string, label long"), "key").collect()
    assert len(got) == len(keys) and {(r.id, r.key, r.label) for r in got} == {(i, k, labels.get(k)) for i, k in enumerate(keys)}
