"""A trie of conversations by their turns, built as z-fast tries.

A conversation is known by its prefixes: one key for its first turn, one for its first two, and so on. Each task holds a
compacted trie of the conversations that it reads, with one node for each fork or end. A node's handle is the prefix whose
length, among those on the edge above the node, is divisible by the highest power of two. Handles are kept in a hash
table, so a fat binary search over the conversation's own prefixes finds the node where it leaves the trie after a number
of look-ups that grows with the logarithm of its length. Conversations are inserted in batches, copies at once.

A full trie expands its edges to one row for each prefix, so what many conversations share leaves the task once. Rows of
equal prefixes are then added up on the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventrules.functions.workspace import saved

#: The key of the prefix without turns.
ROOT = bytes(16)
#: Conversation ids are put into one text in ranges of so many, so that a common conversation has many short texts.
ID_RANGE = 65_536


def two_fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Node:
    """The end of an edge: prefixes longer than ``top`` and up to ``end`` turns of the conversation ``keys``."""

    __slots__ = ("keys", "sizes", "top", "end", "children", "ends", "first")

    def __init__(self, keys, sizes, top: int, end: int):
        self.keys, self.sizes, self.top, self.end = keys, sizes, top, end
        self.children: dict[bytes, Node] = {}
        self.ends, self.first = 0, None


class ZFastTrie:
    """Conversations by their prefix keys; ``keys[d]`` stands for the first d turns, ``sizes[d]`` is the d-th turn's."""

    def __init__(self):
        self.root = Node([ROOT], [0], -1, 0)
        self.handles: dict[bytes, Node] = {}
        self.held = 0

    def place(self, node: Node) -> None:
        self.handles[node.keys[two_fattest(node.top, node.end)]] = node

    def exit_node(self, keys: list[bytes]) -> tuple[Node, Node]:
        """The deepest node that is a prefix of ``keys``, and the node at whose edge they leave (or the same one)."""
        node, low, high = self.root, 0, len(keys) - 1
        while low < high:
            fat = two_fattest(low, high)
            found = self.handles.get(keys[fat])
            if found is None:
                high = fat - 1
            elif found.end < len(keys) and keys[found.end] == found.keys[found.end]:
                node, low = found, found.end
            else:
                high = found.top
        if node.end + 1 < len(keys):
            return node, node.children.get(keys[node.end + 1], node)
        return node, node

    def insert(self, keys: list[bytes], sizes: list[int], first: int, copies: int) -> None:
        """Adds ``copies`` conversations with the same turns, of which ``first`` is the smallest id."""
        above, node = self.exit_node(keys)
        if node is not above:  # they part on the way to this node: fork there
            low, high = above.end + 1, min(node.end, len(keys) - 1)
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if keys[middle] == node.keys[middle] else (low, middle - 1)
            del self.handles[node.keys[two_fattest(node.top, node.end)]]
            fork = Node(node.keys, node.sizes, node.top, low)
            above.children[keys[fork.top + 1]] = fork
            node.top = low
            fork.children[node.keys[low + 1]] = node
            self.place(node)
            self.place(fork)
            above = fork
        if above.end < len(keys) - 1:
            leaf = Node(keys, sizes, above.end, len(keys) - 1)
            above.children[keys[leaf.top + 1]] = leaf
            self.place(leaf)
            self.held += leaf.end - leaf.top
            above = leaf
        above.ends += copies
        above.first = first if above.first is None else min(first, above.first)

    def insert_batch(self, conversations: Iterator[tuple[int, list[bytes], list[int]]]) -> None:
        """Adds (id, keys, sizes) of many conversations, those with the same turns together."""
        groups: dict[bytes, list] = {}
        for conversation, keys, sizes in conversations:
            group = groups.setdefault(keys[-1], [keys, sizes, conversation, 0])
            group[2] = min(group[2], conversation)
            group[3] += 1
        for keys, sizes, first, copies in groups.values():
            self.insert(keys, sizes, first, copies)

    def expanded(self) -> Iterator[tuple]:
        """One row for each prefix: key, parent's key, depth, size of its last turn, smallest id, members, ends."""
        order = [self.root]
        for node in order:
            order.extend(node.children.values())
        members = {}
        for node in reversed(order):
            below = [members[id(child)] for child in node.children.values()]
            firsts = [first for first, _ in below] + ([] if node.first is None else [node.first])
            if not firsts:
                return  # no conversation at all
            first, count = members[id(node)] = min(firsts), node.ends + sum(count for _, count in below)
            for depth in range(node.top + 1, node.end + 1):
                parent = node.keys[depth - 1] if depth else None
                yield node.keys[depth], parent, depth, node.sizes[depth], first, count, node.ends if depth == node.end else 0


def prefix_paths(turns: DataFrame, conversations: DataFrame | None, conv_id: str, turn: str, content: list[str]) -> DataFrame:
    """One row for each conversation: ``id``, the ``keys`` of its prefixes and the ``sizes`` of its turns."""
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in content]
    marked = F.concat(*[part for t in texts for part in (F.length(t).cast("string"), F.lit(":"), t)])
    one = F.struct(F.col(turn).alias("turn"), F.unhex(F.md5(marked)).alias("mark"), F.length(texts[-1]).alias("size"))
    rows = turns.select(F.col(conv_id).cast("long").alias("id"), one.alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_id).cast("long").alias("id")), allowMissingColumns=True)
    gathered = rows.where("id IS NOT NULL").groupBy("id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    listed = gathered.select("id", F.col("turns.mark").alias("marks"), F.col("turns.size").alias("sizes"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_keys = []
            for marks in batch.column(1).to_pylist():
                keys = [ROOT]
                for mark in marks:
                    keys.append(hashlib.md5(keys[-1] + mark).digest())
                all_keys.append(keys)
            sizes = pa.array([[0, *s] for s in batch.column(2).to_pylist()], pa.list_(pa.int64()))
            columns = [batch.column(0), pa.array(all_keys, pa.list_(pa.binary())), sizes]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "keys", "sizes"])

    return listed.mapInArrow(chain, "id long, keys array<binary>, sizes array<long>")


def trie_rows(paths: DataFrame, block: int) -> DataFrame:
    """Prefixes of the conversations that each task reads; a trie of ``block`` prefixes is given out and begun anew."""
    names = ["key", "parent", "depth", "size", "conv_id", "n_convs", "n_ends"]
    kinds = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(trie: ZFastTrie) -> Iterator[pa.RecordBatch]:
            waiting = []
            for row in trie.expanded():
                waiting.append(row)
                if len(waiting) == 50_000:
                    yield table(waiting)
                    waiting = []
            if waiting:
                yield table(waiting)

        def table(waiting: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*waiting), kinds)], names=names)

        trie = ZFastTrie()
        for batch in batches:
            trie.insert_batch(zip(*(batch.column(i).to_pylist() for i in range(3))))
            if trie.held >= block:
                yield from rows(trie)
                trie = ZFastTrie()
        yield from rows(trie)

    schema = "key binary, parent binary, depth long, size long, conv_id long, n_convs long, n_ends long"
    return paths.mapInArrow(build, schema)


def end_digests(paths: DataFrame) -> DataFrame:
    """For every prefix at which conversations end: SHA-256 of their ids in ascending order, joined by commas."""
    ends = paths.select(F.element_at("keys", -1).alias("key"), "id", F.floor(F.col("id") / ID_RANGE).alias("range"))
    ids = F.array_join(F.sort_array(F.collect_list("id")).cast("array<string>"), ",")
    texts = ends.groupBy("key", "range").agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for next_key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if next_key == key:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((key, state.hexdigest()))
                key, state = next_key, hashlib.sha256(ids.encode())
            yield _digests(done)
        if state:
            yield _digests([(key, state.hexdigest())])

    in_order = texts.repartition("key").sortWithinPartitions("key", "range").select("key", "ids")
    return in_order.mapInArrow(digest, "key binary, ends_sha256 string")


def _digests(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
    keys, digests = zip(*done) if done else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], names=["key", "ends_sha256"])


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
    content: tuple[str, ...] = ("role", "text"), block: int = 200_000,
) -> DataFrame:
    """One row for each distinct sequence of first turns, with what its conversations share.

    Two turns are equal when all ``content`` columns are, of which the last has the text; NULL counts as empty. Turns are ordered by ``turn``,
    NULL first, those with the same number in a fixed order. ``conversations`` may list ids that have no turns; rows
    without an id are left out, as are other columns. No rows give no rows.

    ``conv_id`` is the smallest member, ``depth`` the number of turns, ``parent_conv_id`` the parent's smallest member
    (the root has none), ``n_convs`` the number of members. ``n_children`` counts the longer prefixes by one turn,
    ``n_leaves`` the childless nodes at or below the node. ``saved_tokens`` adds up, over the same nodes, the characters
    that members after the first repeat in the node's last turn. ``ends_sha256`` is the digest of the ids that end here.

    A conversation's keys and sizes, 24 bytes for each turn, are held by one task; its texts aren't.
    """
    paths = saved(prefix_paths(turns, conversations, conv_id, turn, list(content)), "conversation-paths")
    same = ["parent", "depth", "size"]
    nodes = trie_rows(paths, block).groupBy("key").agg(
        *[F.min(c).alias(c) for c in [*same, "conv_id"]], *[F.sum(c).alias(c) for c in ("n_convs", "n_ends")]
    )
    nodes = saved(nodes, "conversation-prefixes")
    # The smallest member of a node stays the smallest along one way down. So each node belongs to one chain, named for
    # that conversation, and a chain hangs on a node of another one.
    chain = Window.partitionBy("conv_id")
    repeated = (F.col("n_convs") - 1) * F.col("size")
    leaf = (F.col("n_convs") == F.col("n_ends")).cast("long")
    own = nodes.select(
        "*",
        F.sum(repeated).over(chain.orderBy(F.desc("depth"))).alias("own_saved"),
        F.max(leaf).over(chain).alias("own_leaves"),
        (F.col("depth") < F.max("depth").over(chain)).cast("long").alias("own_children"),
        (F.col("depth") == F.min("depth").over(chain)).alias("top"),
    )
    own = saved(own, "conversation-chains")
    tops = own.where("top AND depth > 0").select("conv_id", "parent", "depth", "own_saved", "own_leaves")
    # Every chain counts for all nodes above it, which are the first keys of its conversation.
    above = tops.join(paths.select(F.col("id").alias("conv_id"), "keys"), "conv_id").select(
        F.posexplode(F.slice("keys", F.lit(1), F.col("depth").cast("int"))).alias("at", "key"),
        "depth", "own_saved", "own_leaves",
    )
    hanging = above.groupBy("key").agg(
        F.sum("own_saved").alias("more_saved"), F.sum("own_leaves").alias("more_leaves"),
        F.sum((F.col("at") == F.col("depth") - 1).cast("long")).alias("more_children"),
    )
    parents = own.select(F.col("key").alias("parent"), F.col("conv_id").alias("above_id"))
    hung = tops.select("conv_id", "parent").join(parents, "parent").select("conv_id", "above_id")
    total = lambda name: (F.col(f"own_{name}") + F.coalesce(f"more_{name}", F.lit(0))).alias(name)
    joined = own.join(hanging, "key", "left").join(end_digests(paths), "key", "left").join(hung, "conv_id", "left")
    return joined.select(
        "conv_id", "depth",
        F.when(F.col("top"), F.col("above_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        total("children").alias("n_children"),
        total("leaves").alias("n_leaves"),
        total("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
