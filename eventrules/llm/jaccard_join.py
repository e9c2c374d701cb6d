"""Near-duplicate texts by an exact Jaccard join over word shingles, with adaptive prefixes.

Every text is a set of shingles, in one global order from rare to frequent. Two sets that are similar enough must share
``m`` of the first shingles of both, if each gives a prefix that is ``m`` - 1 longer than the shortest safe one. A set
whose prefix is expected to meet many others takes a longer prefix and asks for more shared shingles before a pair is
verified; a pair needs the smaller number of its two sets.

Frequencies come from a sketch of fixed size over all texts. It only sets the order, so its errors cost time, not links.

Groups of copies are kept from growing into all their pairs. Equal sets count as one. Then each shingle's sets are
compared with one leader, the set with the fewest rare shingles, which is mostly the text the others were copied from.
Components of these links are known before the join proper, which compares only sets of different components and never
two that both belong to the leader's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrules.functions.components import components
from eventrules.functions.workspace import saved
from eventrules.llm.texts import BoundedCache, list_array, window_hashes, word_hashes

#: Parts of the frequency sketch that are summed apart from each other.
SKETCH_PARTS = 16
#: Up to so many ids are sent to the texts that they stand for; with more, both are shuffled.
SENT_IDS = 2_000_000
#: Neighbouring size classes differ by this factor.
SIZE_STEP = 1.12
#: Hashes of words that a task keeps. Frequent words fit in; hashing a rare one again costs less than room for all.
KEPT_WORDS = 50_000


def shingle_set(text: str, words: int, known: BoundedCache) -> np.ndarray:
    """Sorted distinct hashes of windows of ``words`` words; a shorter text is one shingle, one without words none."""
    hashes = word_hashes(text, known)
    return np.unique(window_hashes(hashes, min(words, len(hashes)))) if len(hashes) else hashes


def set_hash(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def known_words() -> BoundedCache:
    return BoundedCache(xxhash.xxh64_intdigest, KEPT_WORDS)


def summarise(docs: DataFrame, words: int, bits: int) -> DataFrame:
    """For each row ``id``, ``n_shingles`` and ``set_id``, a hash of the set; and the tasks' frequency sketches."""
    id_type = docs.schema["id"].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = known_words(), np.zeros(1 << bits, np.uint32)
        kind = None
        names = ["id", "n_shingles", "set_id", "part", "counts"]
        for batch in batches:
            kind = batch.schema.field(0).type
            sets = [shingle_set(t.as_py() or "", words, known) for t in batch.column(1)]
            if sets:
                flat = np.concatenate(sets) & np.uint64((1 << bits) - 1)
                counts += np.bincount(flat.astype(np.int64), minlength=1 << bits).astype(np.uint32)
            digests = [set_hash(s) if len(s) else None for s in sets]
            n = len(sets)
            columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names=names)
        if kind is not None:
            parts = [p.tobytes() for p in np.split(counts, SKETCH_PARTS)]
            empty = [pa.nulls(SKETCH_PARTS, t) for t in (kind, pa.int64(), pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [*empty, pa.array(range(SKETCH_PARTS), pa.int32()), pa.array(parts, pa.binary())], names=names
            )

    schema = f"id {id_type}, n_shingles long, set_id long, part int, counts binary"
    return saved(docs.mapInArrow(task, schema), "shingle-sets")


def frequencies(sketches: DataFrame) -> np.ndarray:
    """The sum of all tasks' sketches: as many numbers as a sketch has, whatever the number of texts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = np.frombuffer(counts.as_buffer(), np.uint32)
                sums[part] = sums[part] + own if part in sums else own.astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
            names=["part", "counts"],
        )

    rows = sketches.repartition(SKETCH_PARTS, "part").mapInArrow(add, "part int, counts binary").collect()
    return np.concatenate([np.frombuffer(r.counts, np.uint64) for r in sorted(rows)] or [np.zeros(1, np.uint64)])


def matches_wanted(excess: np.ndarray, base: int, most: int, verifying: float) -> int:
    """How many shared prefix shingles a set asks for, by the estimated cost of its candidates.

    ``excess`` has for each shingle in order how many other sets are expected to hold it. A longer prefix meets more
    sets; asking for more matches leaves fewer of them, by Markov's bound, to be verified.
    """
    met = np.cumsum(excess)
    costs = []
    for m in range(1, most + 1):
        meetings = met[min(len(met), base + m - 1) - 1]
        costs.append(meetings * (1 + verifying * base / m))
    return int(np.argmin(costs)) + 1


def prefixes(docs: DataFrame, counts: np.ndarray, words: int, percent: int, most: int, verifying: float) -> DataFrame:
    """For each row ``set_id``, ``n``, ``wanted`` matches and ``tokens``, the prefix in global order."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    id_type = docs.schema["id"].dataType.simpleString()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = known_words(), shared.value
        mask, noise = np.uint64(len(seen) - 1), float(seen.mean())
        noise += 3 * noise**0.5  # what other shingles in the same place add
        for batch in batches:
            rows: list[tuple] = []
            for key, text in zip(batch.column(0), batch.column(1)):
                own = shingle_set(text.as_py() or "", words, known)
                if not len(own):
                    continue
                often = seen[(own & mask).astype(np.int64)]
                order = np.lexsort((own, often))
                base = len(own) - -(-percent * len(own) // 100) + 1
                wanted = matches_wanted(np.maximum(0, often[order] - noise), base, most, verifying)
                rows.append((key.as_py(), set_hash(own), len(own), wanted, own[order[: base + wanted - 1]].view(np.int64)))
            ids, digests, sizes, wanted, tokens = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, batch.schema.field(0).type), pa.array(digests, pa.int64()), pa.array(sizes, pa.int64()),
                    pa.array(wanted, pa.int64()), list_array(list(tokens), pa.int64()),
                ],
                names=["id", "set_id", "n", "wanted", "tokens"],
            )

    return docs.mapInArrow(task, f"id {id_type}, set_id long, n long, wanted long, tokens array<long>")


def whole_sets(docs: DataFrame, words: int) -> DataFrame:
    """For each row with words ``set_id`` and ``tokens``, all of its shingles."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_words()
        for batch in batches:
            sets = [s for t in batch.column(1) if len(s := shingle_set(t.as_py() or "", words, known))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(set_hash, sets), pa.int64()), list_array([s.view(np.int64) for s in sets], pa.int64())],
                names=["set_id", "tokens"],
            )

    return docs.mapInArrow(task, "set_id long, tokens array<long>")


def may_link(percent: int, x: str, y: str) -> Column:
    """Whether what both sets hold from a shared shingle on can be enough, and their sizes are near enough."""
    needed = percent * (F.col(f"{x}.n") + F.col(f"{y}.n"))
    slack = F.least(F.col(f"{x}.wanted"), F.col(f"{y}.wanted")) - 1
    rest = F.least(F.col(f"{x}.n") - F.col(f"{x}.pos"), F.col(f"{y}.n") - F.col(f"{y}.pos")) + slack
    return (100 + percent) * rest >= needed


def size_class(n: Column) -> Column:
    return F.floor(F.log(n.cast("double")) / F.log(F.lit(SIZE_STEP)) + 1e-9).cast("int")


def verified(pairs: DataFrame, firsts: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Of the pairs ``a``, ``b`` those whose sets are similar enough.

    Only texts that a pair needs are read again; ``firsts`` has the id of one text for each set.
    """
    pairs = saved(pairs, "pairs")
    asked = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    needed = saved(firsts.join(asked, "set_id").select(F.col("id").alias("own")).distinct(), "needed")
    if needed.count() <= SENT_IDS:
        needed = F.broadcast(needed)
    texts = rows.join(needed, F.col("id").eqNullSafe(F.col("own")), "left_semi")
    sets = saved(whole_sets(texts, words), "sets")
    left = sets.select(F.col("set_id").alias("a"), F.col("tokens").alias("tokens_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("tokens").alias("tokens_b"))
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    enough = (100 + percent) * both >= percent * (F.size("tokens_a") + F.size("tokens_b"))
    return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b").distinct()


def leader_pairs(posts: DataFrame, percent: int) -> DataFrame:
    """Pairs of each set with the leaders of its shingles, where they may link."""
    posts = posts.select("set_id", "leader", F.struct("n", "wanted", "pos").alias("own"))
    pairs = posts.where((F.col("set_id") != F.col("leader.set_id")) & may_link(percent, "own", "leader"))
    return pairs.select(F.least("set_id", "leader.set_id").alias("a"), F.greatest("set_id", "leader.set_id").alias("b")).distinct()


def other_pairs(posts: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets from different components that share as many prefix shingles as they must.

    The larger set of a pair looks for the smaller in all size classes that it can link with from the shingle's place
    on. Sets in the leader's component (``main``) look for others only.
    """
    own = found.select(F.col("node").alias("set_id"), "component")
    led = found.select(F.col("node").alias("lead_id"), F.col("component").alias("lead_component"))
    posts = posts.withColumn("lead_id", F.col("leader.set_id")).drop("leader").join(own, "set_id", "left").join(led, "lead_id", "left")
    posts = posts.withColumn("component", F.coalesce("component", "set_id"))
    posts = posts.withColumn("main", F.col("component") == F.coalesce("lead_component", "lead_id"))
    mixed = posts.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    posts = posts.join(mixed.where("low < high").select("token"), "token")
    row = F.struct("set_id", "component", "n", "wanted", "pos")
    rest = (100 + percent) * (F.col("n") - F.col("pos") + F.col("wanted") - 1)
    smaller = posts.where(rest >= 2 * percent * F.col("n")).select(
        "token", size_class(F.col("n")).alias("class"), "main", row.alias("y")
    )
    largest = F.least(F.col("n"), F.floor(rest / percent) - F.col("n"))
    smallest = F.ceil(percent * F.col("n") / 100)
    looking = posts.where(largest >= smallest).select(
        "token", F.explode(F.sequence(size_class(smallest), size_class(largest))).alias("class"),
        F.when(F.col("main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True))).alias("mains"),
        row.alias("x"),
    )
    looking = looking.select("token", "class", F.explode("mains").alias("main"), "x")
    met = looking.join(smaller, ["token", "class", "main"]).where(
        (F.col("x.component") != F.col("y.component"))
        & ((F.col("x.n") > F.col("y.n")) | ((F.col("x.n") == F.col("y.n")) & (F.col("x.set_id") > F.col("y.set_id"))))
        & may_link(percent, "x", "y")
    )
    counted = met.groupBy(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).agg(
        F.count_distinct("token").alias("shared"), F.min(F.least("x.wanted", "y.wanted")).alias("wanted")
    )
    return counted.where(F.col("shared") >= F.col("wanted")).select("a", "b")


def labelled(rows: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """``rows`` with the other column of ``labels``, which has each ``key`` once; NULL where there is none.

    ``rows`` is read several times and should be a written table. Keys with over a thousandth of all rows are fewer than a thousand; their labels go to every task. Only rows of other
    keys are shuffled, so a large group doesn't end up in one task.
    """
    label = next(c for c in labels.columns if c != key)
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("rows"))
    frequent = counts.where(F.col("rows") * 1000 > rows.count()).select(key)
    sent = saved(labels.join(F.broadcast(frequent), key).withColumn("sent", F.lit(True)), "frequent-labels")
    known = rows.join(F.broadcast(sent), key, "left")
    apart = F.col("sent").isNotNull() | F.col(key).isNull()
    others = known.where(~apart).drop(label, "sent").join(labels, key, "left")
    return known.where(apart).drop("sent").unionByName(others)


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80,
    sketch_bits: int = 20, most_matches: int = 3, verifying: float = 0.03,
) -> DataFrame:
    """For each row its id, ``n_shingles`` and ``component_id``.

    Two texts link when ``percent`` of a hundred or more of their joint shingles are common to both. ``component_id``
    is the smallest id that links lead to. NULL texts and texts without words have no shingles and link with nothing.
    Rows that repeat an id count as texts of their own; those without an id take part, and get an id's component if
    there is one. Other columns are left out. ``sketch_bits`` sets the size of the frequency sketch; with more texts
    than it has places, more of them make the order better. ``most_matches`` bounds how far prefixes grow.
    ``verifying`` is the cost of a pair's verification for each prefix shingle, next to that of meeting it.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    summary = summarise(rows, words, sketch_bits)
    counts = frequencies(summary.where(F.col("part").isNotNull()).select("part", "counts"))
    found = summary.where(F.col("part").isNull()).select("id", "n_shingles", "set_id")
    firsts = found.where(F.col("set_id").isNotNull()).groupBy("set_id").agg(F.min("id").alias("id"))

    prefix = prefixes(rows, counts, words, percent, most_matches, verifying).alias("p")
    one = firsts.alias("f")
    same = (F.col("p.set_id") == F.col("f.set_id")) & F.col("p.id").eqNullSafe(F.col("f.id"))
    prefix = saved(prefix.join(one, same, "left_semi").drop("id"), "prefixes")
    posts = prefix.select("set_id", F.posexplode("tokens").alias("pos", "token"))
    several = posts.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1").select("token")
    posts = posts.join(several, "token").join(prefix.select("set_id", "n", "wanted"), "set_id")
    posts = saved(posts, "shared-shingles")
    leaders = posts.groupBy("token").agg(F.min(F.struct("pos", "set_id", "n", "wanted")).alias("leader"))
    posts = saved(posts.join(leaders, "token"), "postings")

    linked = components(verified(leader_pairs(posts, percent), firsts, rows, words, percent))
    others = verified(other_pairs(posts, linked, percent), firsts, rows, words, percent)
    linked = components(linked.toDF("a", "b").unionByName(others)).withColumnRenamed("node", "set_id")

    firsts = saved(firsts.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "components")
    least = firsts.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = saved(labelled(firsts.select("set_id", "component"), least, "component").select("set_id", "component_id"), "labels")
    out = labelled(found, labels, "set_id")
    return out.select(F.col("id").alias(doc_id), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
