"""The prefix tree of conversations: which openings they share, and how much text that saves.

A node is a distinct sequence of first turns, and a turn is its role and text.
Every conversation is a member of the nodes along its path; the root has no
turns and holds them all.

Equal conversations are counted as one sequence first, so copies cost nothing
further on. The sequences are sorted and cut into shards. Each shard packs its
part of the tree into a double array over dense turn ids and walks it. All
sequences below a node are neighbours in the order, so a shard only shares
nodes on the paths of its first and last sequence with other shards. These few
are merged by their path. Sums over their subtrees double their reach in each
round, so even very long conversations take few rounds.

A null role or text is empty. Turns are ordered by ``turn``, null first; equal
ones in an order that depends on their content alone. An id in ``conversations``
without turns is a member of the root only. Without any conversation there are
no nodes. Other columns are ignored. Turns are compared by 128-bit hashes; those
of one conversation are handled together, at 28 bytes a turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.stored import stored
from fleetpulse.llm.words import mix

_WORD = r"[^ \t-\r]+"
_STEP = np.uint64(0x9E3779B97F4A7C15)

#: Free places tried at once for a node with several children.
PROBES = 1024


@dataclass
class DoubleArray:
    """A trie over positive symbols: the child of state s by symbol c is ``base[s] + c`` if its ``check`` is s.

    State 0 is the root. Free places have the check -1, the root has -2.
    """

    base: np.ndarray
    check: np.ndarray

    @classmethod
    def pack(cls, symbols: np.ndarray, first: np.ndarray) -> tuple[DoubleArray, np.ndarray]:
        """The trie of the sequences ``symbols[first[k]:first[k + 1]]``, and the state that each symbol leads to."""
        sizes, kinds = np.diff(first), int(symbols.max(initial=0)) + 1
        room = len(symbols) + kinds + 1
        trie = cls(np.zeros(room, np.int64), np.full(room, -1, np.int64))
        trie.check[0] = -2
        states, here, start = np.zeros(len(symbols), np.int64), np.zeros(len(sizes), np.int64), 1
        for depth in range(sizes.max(initial=0)):
            going = np.flatnonzero(sizes > depth)
            at = first[going] + depth
            pairs, where = np.unique(here[going] * kinds + symbols[at], return_inverse=True)
            owner, symbol = pairs // kinds, pairs % kinds
            _, opens, kids = np.unique(owner, return_index=True, return_counts=True)
            place = np.empty(len(pairs), np.int64)
            for k in np.flatnonzero(kids > 1):
                own = slice(opens[k], opens[k] + kids[k])
                place[own], start = trie._fit(symbol[own] - symbol[own.start], start)
                trie._put(owner[own], symbol[own], place[own])
            single = opens[kids == 1]
            free = np.flatnonzero(trie.check == -1)
            if len(free) < len(single):
                trie._grow(len(single))
                free = np.flatnonzero(trie.check == -1)
            place[single] = free[:len(single)]
            trie._put(owner[single], symbol[single], place[single])
            here[going] = states[at] = place[where]
        return trie, states

    def _put(self, parents, symbols: np.ndarray, places: np.ndarray) -> None:
        self.base[parents] = places - symbols
        self.check[places] = parents

    def _fit(self, spread: np.ndarray, start: int) -> tuple[np.ndarray, int]:
        """Free places at the given distances from the first one, and where to begin the next search."""
        while True:
            while start + PROBES + spread[-1] > len(self.check):
                self._grow(int(spread[-1]) + PROBES)
            free = start + np.flatnonzero(self.check[start:start + PROBES] == -1)
            fits = np.flatnonzero((self.check[free[:, None] + spread] == -1).all(axis=1))
            if len(fits):
                return free[fits[0]] + spread, start
            start += PROBES

    def _grow(self, more: int) -> None:
        more = max(more, len(self.check) // 2)
        self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
        self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def child(self, state: int, symbol: int) -> int:
        """The state that ``symbol`` leads to, or -1."""
        at = self.base[state] + symbol
        return int(at) if 0 <= at < len(self.check) and self.check[at] == state else -1


_NODE = ("depth INT, low BIGINT, members BIGINT, words BIGINT, children BIGINT, leaves BIGINT, saved BIGINT, "
         "parent_low BIGINT, ending STRUCT<a: BIGINT, b: BIGINT>, path STRUCT<a: BIGINT, b: BIGINT>, "
         "up STRUCT<a: BIGINT, b: BIGINT>, above ARRAY<STRUCT<a: BIGINT, b: BIGINT>>")


def _pairs(a: np.ndarray, b: np.ndarray, known: np.ndarray | None = None) -> pa.StructArray:
    mask = None if known is None else pa.array(~known)
    return pa.StructArray.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"], mask=mask)


def shard_nodes(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The nodes of one shard of sorted, distinct sequences (turns, copies, low, sequence).

    Nodes that other shards may share have a ``path`` and the paths of their
    ancestors 1, 2, 4, ... levels ``above``; the sums of such nodes leave out
    shared nodes below them, and themselves. ``up`` is the path of a shared parent.
    """
    turns, copies, low = batch.column("turns"), batch.column("copies").to_numpy(), batch.column("low").to_numpy()
    first = np.concatenate([[0], np.cumsum(np.diff(turns.offsets.to_numpy()))])
    flat = turns.flatten()
    a, b, words = (flat.field(k).to_numpy(zero_copy_only=False) for k in ("a", "b", "words"))
    a, b = a.view(np.uint64), b.view(np.uint64)
    _, symbols = np.unique(np.rec.fromarrays([a, b]), return_inverse=True) if len(a) else (a, np.empty(0, np.int64))
    trie, states = DoubleArray.pack(symbols.ravel() + 1, first)
    sizes = np.diff(first)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    size = len(trie.check)
    members, lowest = np.zeros(size, np.int64), np.full(size, np.iinfo(np.int64).max)
    np.add.at(members, states, copies[owner])
    np.minimum.at(lowest, states, low[owner])
    members[0], lowest[0] = copies.sum(), low.min()
    depth, length = np.zeros(size, np.int64), np.zeros(size, np.int64)
    place = np.arange(len(states)) - np.repeat(first[:-1], sizes)
    depth[states], length[states] = place + 1, words
    last = np.zeros(len(sizes), np.int64)
    last[sizes > 0] = states[first[1:][sizes > 0] - 1]
    ending = np.full(size, -1, np.int64)
    ending[last] = np.arange(len(sizes))

    shared = np.zeros(size, bool)
    shared[0] = True
    for k in (0, len(sizes) - 1):
        shared[states[first[k]:first[k + 1]]] = True
    nodes = np.concatenate([[0], np.flatnonzero(trie.check >= 0)])
    nodes = nodes[np.argsort(depth[nodes], kind="stable")]
    parent = np.maximum(trie.check, 0)
    children = np.bincount(parent[nodes[1:]][~shared[nodes[1:]]], minlength=size)
    own = np.where(shared, 0, (members - 1) * length)
    leaves = np.where(shared | (children > 0), 0, 1)
    cuts = np.searchsorted(depth[nodes], np.arange(depth[nodes[-1]] + 2))
    for level in range(len(cuts) - 2, 0, -1):
        at = nodes[cuts[level]:cuts[level + 1]]
        at = at[~shared[at]]
        np.add.at(own, parent[at], own[at])
        np.add.at(leaves, parent[at], leaves[at])

    ids = np.zeros((2, size), np.uint64)
    above: dict[int, list[int]] = {0: []}
    for k in {0, len(sizes) - 1}:
        steps = np.arange(1, sizes[k] + 1).astype(np.uint64) * _STEP
        span = slice(first[k], first[k + 1])
        path = np.concatenate([[0], states[span]])
        for side, hashes in enumerate((a, b)):
            ids[side, path[1:]] = np.cumsum(mix(hashes[span] + steps), dtype=np.uint64)
        for d in range(1, len(path)):
            above[int(path[d])] = [path[d - (1 << j)] for j in range(d.bit_length())]
    lists = [above.get(n, []) for n in nodes.tolist()]
    flat_above = np.array([x for one in lists for x in one], np.int64)
    ends = pa.array(np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32))
    up, seq = parent[nodes], batch.column("sequence")
    held = ending[nodes]
    sequence = [seq.field(k).to_numpy().view(np.uint64)[np.maximum(held, 0)] for k in ("a", "b")]
    return pa.RecordBatch.from_arrays([
        pa.array(depth[nodes].astype(np.int32)), *(pa.array(x[nodes]) for x in (lowest, members, length, children, leaves, own)),
        pa.array(lowest[up], mask=nodes == 0), _pairs(*sequence, held >= 0), _pairs(*ids[:, nodes], shared[nodes]),
        _pairs(*ids[:, up], shared[up] & (nodes > 0)), pa.ListArray.from_arrays(ends, _pairs(*ids[:, flat_above])),
    ], names=["depth", "low", "members", "words", "children", "leaves", "saved", "parent_low", "ending", "path", "up", "above"])


def _merged(shared: DataFrame) -> DataFrame:
    """Shared nodes, one row each, with their whole subtrees counted."""
    nodes = shared.groupBy("path").agg(
        F.max("depth").alias("depth"), F.min("low").alias("low"), F.sum("members").alias("members"),
        F.max("words").alias("words"), F.sum("children").alias("children"), F.sum("leaves").alias("leaves"),
        F.sum("saved").alias("saved"), F.max("ending").alias("ending"), F.max("above").alias("above"))
    nodes = stored(nodes, "trie_nodes")
    inner = nodes.filter("depth > 0").groupBy(F.get("above", F.lit(0)).alias("path")).agg(F.count("*").alias("more"))
    nodes = nodes.join(inner, "path", "left").withColumn("children", F.col("children") + F.coalesce("more", F.lit(0))).drop("more")
    nodes = nodes.withColumn("leaves", F.col("leaves") + (F.col("children") == 0).cast("bigint")).withColumn(
        "saved", F.col("saved") + (F.col("members") - 1) * F.col("words"))
    nodes = stored(nodes, "trie_nodes")
    rounds = (nodes.agg(F.max("depth")).first()[0] or 0).bit_length()
    for k in range(rounds):
        # So far each node has counted what lies less than 2^k levels below it; those 2^k levels below pass theirs on.
        below = nodes.filter(F.size("above") > k).groupBy(F.get("above", F.lit(k)).alias("path")).agg(
            F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
        nodes = stored(nodes.join(below, "path", "left").withColumn("leaves", F.col("leaves") + F.coalesce("l", F.lit(0)))
                       .withColumn("saved", F.col("saved") + F.coalesce("s", F.lit(0))).drop("l", "s"), "trie_nodes")
    return nodes


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    has all ``conv_id``, by default those with turns. A node's text is the first
    ``depth`` turns of conversation ``conv_id``, its smallest member. Nodes have
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes in the subtree), ``saved_tokens`` (words that needn't be
    repeated when each node of the subtree is kept once) and ``ending``. The
    second table has ``conv_id`` and the ``ending`` of the node where it ends.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    keyed = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
                         F.regexp_count(text, F.lit(_WORD)).cast("int").alias("words"))
    order = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("set"), "turn", "a", "b", "words")))
    whole = keyed.groupBy("conv_id").agg(order.alias("turns"))
    if conversations is not None:
        whole = conversations.select("conv_id").distinct().join(whole, "conv_id", "left")
    kind = "ARRAY<STRUCT<a: BIGINT, b: BIGINT, words: INT>>"
    plain = F.transform("turns", lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["words"].alias("words")))
    whole = whole.withColumn("turns", F.coalesce(plain, F.array().cast(kind)))
    ending = F.struct(F.xxhash64("turns").alias("a"), F.xxhash64(F.lit(1), "turns").alias("b"))
    whole = stored(whole.withColumn("ending", ending), "conversations")

    distinct = whole.groupBy(F.col("ending").alias("sequence")).agg(
        F.first("turns").alias("turns"), F.count("*").alias("copies"), F.min("conv_id").cast("bigint").alias("low"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield shard_nodes(batch)

    nodes = stored(distinct.repartitionByRange("turns").sortWithinPartitions("turns").select("turns", "copies", "low", "sequence")
                   .mapInArrow(walk, _NODE), "trie_nodes")
    upper = _merged(nodes.filter("path is not null"))
    lows = upper.select(F.col("path").alias("up"), F.col("low").alias("up_low"))
    columns = ["depth", "low", "parent_low", "members", "children", "leaves", "saved", "ending"]
    inner = nodes.filter("path is null")
    rows = inner.filter("up is null").select(*columns).unionByName(
        inner.filter("up is not null").join(lows, "up").withColumn("parent_low", F.col("up_low")).select(*columns)).unionByName(
        upper.withColumn("up", F.get("above", F.lit(0))).join(lows, "up", "left")
        .withColumn("parent_low", F.col("up_low")).select(*columns))
    return rows.select(
        F.col("low").alias("conv_id"), F.col("depth").cast("bigint").alias("depth"), F.col("parent_low").alias("parent_conv_id"),
        F.col("members").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), "ending"), whole.select("conv_id", "ending")
