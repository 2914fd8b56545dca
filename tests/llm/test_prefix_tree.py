"""The tree of shared beginnings, against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from ledgerlake.llm.prefix_tree import build_tree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def expected(conversations: list[tuple]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations:
        turns = tuple((turn[0] or "", turn[1] or "") if turn else ("", "") for turn in turns or [])
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv_id, len(turns)))
    children, sums, found = defaultdict(list), {}, set()
    for node in sorted(members, key=len, reverse=True):
        held = members[node]
        saved = (len(held) - 1) * len(node[-1][1]) if node else 0
        below = [sums[child] for child in children[node]]
        sums[node] = sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below)
        ends = ",".join(str(c) for c, length in sorted(held) if length == len(node))
        parent = min(c for c, _ in members[node[:-1]]) if node else None
        if node:
            children[node[:-1]].append(node)
        found.add((min(held)[0], len(node), parent, len(held), len(below), *sums[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("block", [2, 8])
def test_tree_agrees_with_a_plain_one(spark, block):
    # invented turns, few enough to share beginnings
    chosen = random.Random(2)
    rows = [(i, [(chosen.choice("ua"), chosen.choice(["x", "yy", "", None])) for _ in range(chosen.choice([0, 1, 2, 5]))]) for i in range(-40, 80)]
    rows += [(900, [("u", "x")] * 11), (901, [("u", "x")] * 9), (200_000, None), (200_001, [None])]
    found = [tuple(r) for r in build_tree(spark.createDataFrame(rows, SCHEMA).repartition(3), block).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows)


def test_empty_tables_and_missing_ids(spark):
    assert build_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    assert build_tree(spark.createDataFrame([(None, [("u", "x")])], SCHEMA)).count() == 0
    only = build_tree(spark.createDataFrame([(7, []), (7, [])], SCHEMA)).collect()
    assert [(r["conv_id"], r["depth"], r["n_convs"], r["ends_sha256"]) for r in only] == [(7, 0, 2, hashlib.sha256(b"7,7").hexdigest())]
