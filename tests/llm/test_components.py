"""Connected components against brute force, with links spread over so many tasks that none sees a whole component."""

from __future__ import annotations

import random

import pytest

from riskframe.llm import components


@pytest.mark.parametrize(("limit", "kind"), [(1 << 20, "long"), (5, "long"), (5, "binary")])
def test_components_match_brute_force(spark, monkeypatch, limit, kind):
    monkeypatch.setattr(components, "LINKS", limit)
    dice = random.Random(limit)
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(90, 130)] + [(dice.randrange(200, 300), dice.randrange(200, 300)) for _ in range(60)]
    root = {node: node for link in links for node in link}
    for a, b in links * len(root):
        root[a] = root[b] = min(root[a], root[b])
    value = (lambda node: node) if kind == "long" else (lambda node: bytearray(node.to_bytes(2, "big")))
    table = spark.createDataFrame([(value(a), value(b)) for a, b in links], f"a {kind}, b {kind}").repartition(9)
    got = {bytes(r.node) if kind == "binary" else r.node: r.root for r in components.connected_components(table).collect()}
    linked = {node for a, b in links if a != b for node in (a, b)}
    assert got == {bytes(value(n)) if kind == "binary" else n: value(root[n]) for n in linked}


def test_no_links_have_no_components(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
