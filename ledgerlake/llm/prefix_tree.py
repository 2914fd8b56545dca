"""The tree of shared beginnings in a set of conversations.

A node is a sequence of turns with which at least one conversation begins. Turn
ids stand in positional columns, and one ``ROLLUP`` over them aggregates every
prefix at once; ``grouping_id`` tells how many turns a group has. A longer
conversation goes on in a further block of columns, keyed by the node that its
former block ended in. Where only one sequence of turns goes on from such a node,
the rest of it can't branch any more and needs no further blocks. A second
``ROLLUP``, from the last block to the first, sums up what lies below each node.

Conversations with the same turns are counted first and go through all of this
as one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.staging import staged
from ledgerlake.operators.joins import salted_lookup_join

BLOCK_TURNS = 8
"""Turn columns of one rollup."""
_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
_ID_BITS = 16
"""Conversation ids that differ only in so many low bits are joined in one step."""


def _after(node: Column, turns: Column) -> Column:
    """Id of the node that these turns lead to."""
    return F.aggregate(turns, node, lambda held, turn: F.xxhash64(held, turn["hash"], turn["chars"]))


def _rollup(rows: DataFrame, turns: int, sums: str) -> DataFrame:
    """Aggregate the rows of each block key and prefix of its turn columns; ``depth`` is the number of turns."""
    names = [f"t{i}" for i in range(turns)]
    depth = f"{turns} - bit_count(grouping_id())"
    query = f"""
        SELECT base, array({", ".join(names)}) AS turns, {depth} AS depth, {sums}
        FROM {{rows}}
        GROUP BY base, ROLLUP ({", ".join(names)})
    """
    grouped = rows.sparkSession.sql(query, rows=rows.select("*", *(F.get("turns", i).alias(name) for i, name in enumerate(names))).drop("turns"))
    grouped = grouped.filter("depth = 0 OR get(turns, depth - 1) IS NOT NULL")  # else the rows ended before
    return grouped.withColumn("turns", F.slice("turns", 1, F.col("depth"))).withColumn("id", _after(F.col("base"), F.col("turns")))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the joined ids of each node, which come sorted and in parts."""
    node, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for new, part in zip(batch.column("id").to_pylist(), batch.column("part").to_pylist(), strict=True):
            if new == node:
                digest.update(b",")
            else:
                if digest:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = new, hashlib.sha256()
            digest.update(part.encode())
        yield pa.RecordBatch.from_pydict({"id": pa.array(nodes, pa.int64()), "ends_sha256": pa.array(digests, pa.string())})
    if digest:
        yield pa.RecordBatch.from_pydict({"id": pa.array([node], pa.int64()), "ends_sha256": pa.array([digest.hexdigest()])})


def _ends(rows: DataFrame) -> DataFrame:
    """Per node the digest of the conversations that end there.

    Ids are joined in parts of bounded length first; a digest can't be put
    together from others, so each node's parts then pass through one task, which
    holds one of them at a time.
    """
    parts = rows.groupBy("id", F.shiftright("conv_id", _ID_BITS).alias("range")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("part"))
    return parts.repartition("id").sortWithinPartitions("id", "range").select("id", "part").mapInArrow(_digest_ends, "id long, ends_sha256 string")


def _saved(n_convs: Column, turns: Column) -> Column:
    """Characters of these turns that all but one of the conversations needn't repeat."""
    return F.when(n_convs == 1, F.lit(0).cast("long")).otherwise((n_convs - 1) * F.aggregate(turns, F.lit(0).cast("long"), lambda held, turn: held + turn["chars"]))


def _tail_nodes(tails: DataFrame) -> DataFrame:
    """The nodes of ``turns`` that follow one another without a branch, all with the same members."""
    step = F.explode(F.sequence(F.lit(1), F.size("turns")))
    last = F.col("place") == F.size("turns")
    return tails.select("*", step.alias("place")).select(
        "conv_id",
        (F.col("first") + F.col("place")).cast("long").alias("depth"),
        F.when(F.col("place") == 1, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(last, 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        _saved(F.col("n_convs"), F.slice("turns", F.col("place"), F.size("turns"))).alias("saved_tokens"),
        F.when(last, F.col("ends_sha256")).alias("ends_sha256"),
    )


def build_tree(conversations: DataFrame, block: int = BLOCK_TURNS) -> DataFrame:
    """One row per node of the prefix tree, from ``conv_id`` (a whole number) and ``turns``.

    ``turns`` lists (``role``, ``text``) in order; null ones, roles and texts count
    as empty. The members of a node are the conversations that begin with its
    turns; those without turns belong to the root only. Columns: ``conv_id``, the
    smallest member; ``depth``; ``parent_conv_id``, null for the root;
    ``n_convs``; ``n_children``; ``n_leaves``, the childless nodes from here down;
    ``saved_tokens``, the characters that needn't be repeated if every node from
    here down is stored once; ``ends_sha256`` of the comma-joined ids of the
    conversations that end here. ``depth`` and ``conv_id`` name a node. Rows
    without ``conv_id`` are left out; an id that is given twice counts twice. An
    empty table has no nodes.
    """
    turn = F.transform(F.coalesce("turns", F.array()), lambda t: F.struct(F.xxhash64(F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))).alias("hash"), F.coalesce(F.length(t["text"]), F.lit(0)).alias("chars")))
    root = F.lit(0).cast("long")
    rows = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turns"))
    rows = staged(rows.withColumn("id", _after(root, F.col("turns"))), "turn-ids")
    distinct = rows.groupBy("turns").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    rest = staged(distinct.select("*", F.size("turns").alias("length"), _after(root, F.col("turns")).alias("end"), root.alias("base")), "sequences")

    blocks, tails, upto = [], [], 0
    while not blocks or not rest.isEmpty():
        nodes = _rollup(rest.drop("end"), block, "sum(n_convs) AS n_convs, min(conv_id) AS conv_id, max(length) AS longest")
        before = F.slice("turns", 1, F.greatest(F.col("depth") - 1, F.lit(0)))
        nodes = nodes.withColumns({"parent": F.when(F.col("depth") > 0, _after(F.col("base"), before)), "level": (F.col("depth") + upto).cast("long")})
        blocks.append(staged(nodes.filter("depth > 0") if upto else nodes, "nodes"))
        upto += block
        longer = rest.filter(F.col("length") > upto).select(
            "conv_id", "n_convs", "length", "end", _after(F.col("base"), F.slice("turns", 1, block)).alias("base"), F.slice("turns", block + 1, F.size("turns")).alias("turns")
        )
        alone = longer.groupBy("base").agg(F.count(F.lit(1)).alias("sequences"), F.min("end").alias("end")).filter("sequences = 1")
        longer = staged(longer.join(alone.select("end", F.lit(True).alias("alone")), "end", "left"), "sequences")
        tails.append(longer.filter("alone").withColumn("first", F.lit(upto)))
        rest = longer.filter("alone is null").drop("alone")

    sums, below = [], None
    for nodes, tail in zip(reversed(blocks), reversed(tails), strict=True):
        ended = tail.select(F.col("base").alias("id"), F.lit(1).cast("long").alias("leaves_below"), _saved(F.col("n_convs"), F.col("turns")).alias("saved_below"))
        below = ended if below is None else ended.unionByName(below)
        leaf = (F.col("longest") == F.col("level")).cast("long")
        own = nodes.join(below, "id", "left").select(
            "base",
            "turns",
            (leaf + F.coalesce("leaves_below", F.lit(0))).alias("leaves"),
            (_saved(F.col("n_convs"), F.slice("turns", -1, 1)) + F.coalesce("saved_below", F.lit(0))).alias("saved"),
        )
        total = staged(_rollup(own.filter("leaves > 0 or saved > 0"), block, "sum(leaves) AS n_leaves, sum(saved) AS saved_tokens").select("id", "depth", "n_leaves", "saved_tokens"), "sums")
        below = total.filter("depth = 0").select("id", F.col("n_leaves").alias("leaves_below"), F.col("saved_tokens").alias("saved_below"))
        sums.append(total if nodes is blocks[0] else total.filter("depth > 0"))

    tail, nodes, total = (reduce(DataFrame.unionByName, tables) for tables in (tails, blocks, sums))
    nodes = nodes.select("id", "parent", F.col("level").alias("depth"), "conv_id", "n_convs")
    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.select("parent").filter("parent is not null").unionByName(tail.select(F.col("base").alias("parent")))
    children = children.groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("n_children"))
    ends = staged(_ends(rows), "ends")
    full = salted_lookup_join(nodes, parents, "parent", "id", "left").join(total.drop("depth"), "id").join(children, "id", "left").join(ends, "id", "left")
    full = full.withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    tail = tail.join(ends.withColumnRenamed("id", "end"), "end").join(parents.withColumnRenamed("parent", "base"), "base")
    return full.select(*_COLUMNS).unionByName(_tail_nodes(tail)).fillna(hashlib.sha256().hexdigest(), "ends_sha256")
