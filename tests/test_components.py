"""Components of random graphs, long chains and stars, against a plain search."""

from __future__ import annotations

import random

from ledgerlake.operators import components


def _by_search(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(near):
        todo = [] if node in found else [node]
        while todo:
            if (n := todo.pop()) not in found:
                found[n] = node
                todo += near[n]
    return {n: least for n, least in found.items() if n != least}


def test_components_agree_with_a_search(spark):
    draw = random.Random(5)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(140)] + [(i, i + 1) for i in range(400, 440)]
    links += [(500, 501), (501, 500)]
    found = components.component_of(spark.createDataFrame([(a, b) for a, b in links if a != b], "a long, b long"))
    assert {r["id"]: r["component_id"] for r in found.collect()} == _by_search([(a, b) for a, b in links if a != b])


def test_stars_need_no_turn(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "staged", lambda rows, label, write=components.staged: written.append(label) or write(rows, label))
    stars = spark.createDataFrame([(1, i) for i in range(2, 50)] + [(60, 61)], "a long, b long")
    assert components.component_of(stars).count() == 49
    assert len(written) == 1
