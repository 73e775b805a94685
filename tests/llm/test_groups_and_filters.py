"""Vector clusters, the filter audit and SimHash groups against brute force, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from texts import prose

from riskframe.llm import centroid_clusters, filter_audit, simhash_groups


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_clusters(rows: list[tuple], k: int, rounds: int, dimensions: int) -> dict:
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:k]]
    for step in range(rounds + 1):
        found = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in kept}
        if step < rounds:
            members = defaultdict(list)
            for i, v in kept:
                members[found[i][1]].append(v)
            centroids = [[sum(x) // len(members[n]) for x in zip(*members[n])] if members[n] else c for n, c in enumerate(centroids)]
    sums = defaultdict(int)
    for distance, n in found.values():
        sums[n] += distance
    return {i: (n, d, sums[n], sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, (d, n) in found.items()}


def embeddings(spark, rows: list[tuple]):
    return spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, embedding array<float>, cluster int, products string")


@pytest.mark.parametrize("rounds", [0, 1, 5])
def test_clusters_match_brute_force(spark, rounds):
    dice = random.Random(rounds)
    near = lambda value: float(np.float32(value))
    rows = [(i, [near(dice.gauss(i % 7, 0.4)) for _ in range(4)]) for i in range(300)]
    rows += [(1000 + i, [0.5, 0.5, -0.5, 0.25]) for i in range(40)]  # ties: equal vectors start several clusters
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0, None, 1.0, 1.0]), (2004, [1.0, math.nan, 1.0, 1.0]), (2005, [math.inf] * 4)]
    got = centroid_clusters.centroid_clusters(embeddings(spark, rows + odd), 25, rounds, 4).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == brute_clusters(rows + odd, 25, rounds, 4) and len(got) == len(rows)


def test_clusters_of_few_and_of_huge_vectors(spark):
    assert centroid_clusters.centroid_clusters(embeddings(spark, [(1, None)])).count() == 0
    rows = [(1, [3e38] * 64), (2, [-3e38] * 64), (3, [0.0] * 64), (3, [0.0] * 64), (None, [1.0] * 64)]
    got = centroid_clusters.centroid_clusters(embeddings(spark, rows), 2, 3).collect()
    assert len(got) == 5 and all(r.distance >= 0 and r.inertia >= r.cluster_inertia >= r.distance for r in got)


def brute_audit(docs: list[tuple], labels: dict) -> dict:
    fails, seen = [], defaultdict(list)
    for doc_id, text, part in docs:
        seen[text or ""].append(doc_id)
    for doc_id, text, part in docs:
        text = text or ""
        w = words(text)
        rules = [len(w) < 50, 100 * len(set(w)) < 65 * len(w), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search(r"[#$%&*|]", text)), min(seen[text]) < doc_id]
        fails.append((part or "", {f for f, bad in zip("ABCDE", rules) if bad}, *labels.get(doc_id, (0, 0))))
    out = {}
    for part in {f[0] for f in fails}:
        mine, removed_by = [f for f in fails if f[0] == part], defaultdict(int)
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order):
                before = [f for f in mine if not f[1] & set(order[:step])]
                gone = [f for f in before if letter in f[1]]
                removed_by[letter] += len(gone)
                out[part, order, step + 1] = [len(before) - len(gone), len(gone), sum(letter in f[1] for f in mine) - len(gone), sum(f[1] == {letter} for f in mine),
                                              sum(f[2] for f in gone), sum(f[3] for f in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return {key: tuple(row) for key, row in out.items()}


def test_filter_audit_matches_brute_force(spark, monkeypatch):
    dice = random.Random(3)
    texts = [None, "", " \n", prose(1, 80), prose(2, 60).upper(), prose(3, 30) + " #", "a b " * 40, "É x " * 60, prose(4, 90) + " |", prose(5, 55).title(), "a\x85b\x0bc\x1cd"]
    docs = [(k, dice.choice(texts), dice.choice(["web", "books", None, ""])) for k in range(400)]
    labels = {k: (dice.randint(0, 1), dice.randint(0, 1)) for k in range(0, 500, 3)}
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, source string, fails int, part string").repartition(3)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    monkeypatch.setattr(filter_audit, "RANGE", 40)
    got = filter_audit.filter_audit(table, marks).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == brute_audit(docs, labels) and len(got) == 600 * 3
    assert filter_audit.filter_audit(table.limit(0), marks).count() == 0


def test_filter_audit_counts_every_repeated_row(documents, spark):
    docs = documents([(1, "one"), (1, "one"), (None, "one"), (None, None), (2, "one")])
    row = filter_audit.filter_audit(docs, spark.createDataFrame([(1, 1, None)], "doc_id long, quality int, toxic int")).where("filter_order = 'EABCD' AND step = 1").first()
    assert (row.kept, row.removed, row.good_lost, row.toxic_lost) == (4, 1, 0, 0)


def brute_fingerprint(text: str | None) -> int:
    w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(prints: list[int]) -> list[int]:
    root = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return root


def test_near_copies_match_brute_force(documents):
    dice, rows = random.Random(5), []
    for k in range(500):
        w = prose(k % 12, 200 + k % 12).split()
        for _ in range(dice.randint(0, 6)):
            w[dice.randrange(len(w))] = dice.choice(["NEW", "é", "x"])
        rows.append((k, "\n ".join(w)))
    rows += [(500, None), (501, ""), (502, "\t"), (503, "one"), (504, "ONE"), (505, "a b"), (506, "a\x85b c d"), (507, prose(77, 3))]
    prints = [brute_fingerprint(text) for _, text in rows]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups.near_copies(documents(rows)).collect()}
    assert got == {k: (f"{p:016x}", root) for k, (p, root) in enumerate(zip(prints, brute_components(prints)))}


def test_groups_of_scattered_fingerprints_match_brute_force(spark, monkeypatch):
    """Chains of three flipped bits, dense balls and lone fingerprints: made-up prints in place of texts."""
    dice, prints = random.Random(6), [0, (1 << 64) - 1]
    for _ in range(12):
        at = dice.getrandbits(64)
        for k in range(dice.choice([3, 40])):
            prints.append(at)
            near = at
            for bit in dice.sample(range(64), dice.choice([1, 2, 3, 3, 4])):
                near ^= 1 << bit
            at = near if dice.random() < 0.5 else at
            prints.append(near)
    rows = [(k, p - (1 << 64) if p >> 63 else p) for k, p in enumerate(prints)]
    monkeypatch.setattr(simhash_groups, "fingerprints", lambda docs, size: docs)
    got = simhash_groups.near_copies(spark.createDataFrame(rows, "doc_id long, print long")).collect()
    assert [r.component_id for r in sorted(got)] == brute_components(prints)


def test_near_copies_of_no_and_of_repeated_rows(documents):
    assert simhash_groups.near_copies(documents([])).count() == 0
    got = simhash_groups.near_copies(documents([(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, prose(1, 50))])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 4), (4, 4), (4, 4)]
