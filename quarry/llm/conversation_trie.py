"""The prefix tree of a set of conversations: which openings they share, and what sharing saves.

A turn becomes a fixed-width id, a conversation the string of its turns' ids. Sorted by
range, the strings are put into radix trees of bounded size; only prefixes of whole turns
become nodes. A node whose conversations all lie in one tree is finished there. The few
that neighbouring trees share are the prefixes of each tree's first and last string; they
are added up afterwards.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.radix_tree import RadixTree
from quarry.llm.sides import small_side
from quarry.session import stored

#: Bytes of a turn's id: twelve of its hash, then its text's length in UTF-8 as a big-endian number.
WIDTH = 16
#: Different conversations in one radix tree.
TREE_SIZE = 20_000
ROWS_OUT = 10_000

NODE = {
    "id": "binary", "parent_id": "binary", "depth": "long", "conv_id": "long", "parent_conv_id": "long", "n_convs": "long",
    "n_children": "long", "n_leaves": "long", "saved_tokens": "long", "text_bytes": "long", "ends_sha256": "string",
}
_KINDS = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}


def conversation_key(messages: Column) -> Column:
    """The turn ids of an array of ``role, text`` structs in a row; null roles and texts count as empty."""
    def turn_id(message: Column) -> Column:
        role, text = (F.coalesce(message[part], F.lit("")) for part in ("role", "text"))
        digest = F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)
        return F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(F.octet_length(text)), 8, "0"))

    return F.unhex(F.array_join(F.transform(F.coalesce(messages, F.array()), turn_id), ""))


def _joined_ids(batches):
    """One row for each run of rows with the same key: its first id, all its ids as text, and their number."""
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        runs = [(key, [conv for _, conv in run]) for key, run in groupby(rows, lambda row: row[0])]
        yield pa.RecordBatch.from_arrays([
            pa.array([key for key, _ in runs], pa.binary()),
            pa.array([next((i for i in ids if i is not None), None) for _, ids in runs], pa.int64()),
            pa.array([",".join(str(i) for i in ids if i is not None) for _, ids in runs], pa.string()),
            pa.array([len(ids) for _, ids in runs], pa.int64()),
        ], ["key", "conv_id", "ids", "n"])


def _distinct(batches):
    """``key, (n, smallest id, SHA-256 of the joined ids)`` of each run of equal keys, however many batches it spans."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for key, run in groupby(rows, lambda row: row[0]):
        n, least, digest, comma = 0, None, hashlib.sha256(), b""
        for _, conv, ids, count in run:
            n += count
            if ids:
                least = conv if least is None else least
                digest.update(comma + ids.encode())
                comma = b","
        yield key, (n, least, digest.hexdigest())


def _tree_nodes(tree: RadixTree) -> list[tuple]:
    """Rows like ``NODE``: finished nodes without an id, and what this tree adds to the nodes it may share."""
    parents, turns, values = zip(*tree.prefixes(WIDTH))
    open_nodes = set(range(next(i for i, value in enumerate(values) if value) + 1))
    last = len(parents) - 1
    while last >= 0:
        open_nodes.add(last)
        last = parents[last]

    ids, hashers, depths = {}, {}, [0] * len(parents)
    for i, parent in enumerate(parents):
        if i:
            depths[i] = depths[parent] + 1
        if i in open_nodes:
            hashers[i] = hashers[parent].copy() if i else hashlib.sha256()
            hashers[i].update(turns[i])
            ids[i] = hashers[i].digest()

    count = [value[0] if value else 0 for value in values]
    least = [value[1] if value else None for value in values]
    children, leaves, saved = ([0] * len(parents) for _ in range(3))
    for i in range(len(parents) - 1, -1, -1):
        parent = parents[i]
        if i not in open_nodes:
            leaves[i] += not children[i]
            saved[i] += (count[i] - 1) * int.from_bytes(turns[i][-4:])
            children[parent] += 1
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
        if i:
            count[parent] += count[i]
            least[parent] = min((c for c in (least[parent], least[i]) if c is not None), default=None)

    return [
        (ids.get(i), ids.get(parent), depths[i], least[i], least[parent] if i and parent not in open_nodes else None, count[i],
         children[i], leaves[i], saved[i], int.from_bytes(turns[i][-4:]), values[i][2] if values[i] else None)
        for i, parent in enumerate(parents)
    ]


def _grow(batches):
    """The nodes of radix trees over consecutive stretches of the sorted keys."""
    tree, size = RadixTree(), 0

    def rows():
        nodes = _tree_nodes(tree)
        for start in range(0, len(nodes), ROWS_OUT):
            columns = zip(*nodes[start:start + ROWS_OUT])
            yield pa.RecordBatch.from_arrays([pa.array(c, _KINDS[k]) for c, k in zip(columns, NODE.values())], list(NODE))

    for key, value in _distinct(batches):
        tree[key] = value
        size += 1
        if size == TREE_SIZE:
            yield from rows()
            tree, size = RadixTree(), 0
    if size:
        yield from rows()


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """``id, n_leaves, saved_tokens`` of ``nodes`` (those and parent_id) summed over each node's subtree.

    Every pass doubles how far down the sums reach, so the number of passes grows with
    the logarithm of the depth.
    """
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    reach = stored(nodes.select("id", F.col("parent_id").alias("above"), "n_leaves", "saved_tokens"))
    while not reach.where("above is not null").isEmpty():
        lifted = reach.where("above is not null").select(F.col("above").alias("id"), "n_leaves", "saved_tokens")
        totals = reach.select("id", "n_leaves", "saved_tokens").union(lifted).groupBy("id").agg(*sums)
        further = small_side(reach.select(F.col("id").alias("above"), F.col("above").alias("next")))
        steps = reach.select("id", "above").join(further, "above", "left").select("id", F.col("next").alias("above"))
        reach = stored(steps.join(totals, "id"))
    return reach.drop("above")


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of ``conversations`` (conv_id, messages), the empty one included.

    ``messages`` is an array of ``role, text`` structs. A node of ``depth`` d stands for the first d turns
    of its ``n_convs`` members; ``conv_id`` is the smallest member and ``parent_conv_id`` that of the node one
    turn shorter (null for the root). ``n_children`` counts the nodes one turn longer, ``n_leaves`` the
    childless ones in the subtree, ``saved_tokens`` sums over the subtree the bytes of each node's last text
    for every member but one, and ``ends_sha256`` is the SHA-256 of the ids, ascending and joined by commas,
    of the members that end here.

    Null messages count as none, null roles and texts as empty. Rows that repeat an id are members of
    their own; rows without an id count too but are never listed or the smallest. An empty table gives an
    empty result; other columns are ignored.
    """
    keyed = stored(conversations.select(conversation_key(F.col("messages")).alias("key"), F.col("conv_id").cast("long")))
    listed = keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(
        _joined_ids, "key binary, conv_id long, ids string, n long")
    nodes = stored(stored(listed).repartitionByRange("key").sortWithinPartitions("key", "conv_id").mapInArrow(
        _grow, ", ".join(f"{name} {kind}" for name, kind in NODE.items())))

    parts = nodes.where("id is not null").groupBy("id").agg(
        *(F.first(c).alias(c) for c in ("parent_id", "depth", "text_bytes")), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")), F.max("ends_sha256").alias("ends_sha256"))
    parts = stored(parts)
    also = parts.groupBy(F.col("parent_id").alias("id")).agg(F.count("*").alias("more"))
    shared = parts.join(also, "id", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0))).withColumns({
        "n_leaves": F.col("n_leaves") + (F.col("n_children") == 0).cast("long"),
        "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("text_bytes"),
    })
    shared = stored(shared)
    sums = _subtree_sums(shared)
    whole = shared.drop("n_leaves", "saved_tokens").join(sums, "id").withColumn("parent_conv_id", F.lit(None).cast("long"))
    every = whole.select(*NODE).union(nodes.where("id is null").select(*NODE))
    above = small_side(parts.select(F.col("id").alias("parent_id"), F.col("conv_id").alias("above")))
    return every.join(above, "parent_id", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
