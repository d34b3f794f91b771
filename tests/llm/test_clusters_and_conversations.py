"""Centroid clustering and the conversation trie against brute-force versions, on small made-up rows."""

import collections
import hashlib
import random
import zlib

import numpy as np
import pytest

from quarry.llm import centroid_clusters, conversation_trie

TURNS = "conv_id long, turn long, role string, text string, node string"


def _clusters(rows, k=16, rounds=3):
    kept = [(i, [int(np.floor(64 * x)) for x in v]) for i, v in rows if v and len(v) == 64 and None not in v and np.isfinite(v).all()]
    kept.sort(key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest() if r[0] is not None else "", r[1]))
    points = np.array([v for _, v in kept], dtype=np.int64)
    centroids = points[:k].copy()
    for _ in range(rounds):
        nearest = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        for c in np.unique(nearest):
            part = points[nearest == c]
            centroids[c] = [int(total) // len(part) for total in part.sum(0)]
    distance = ((points[:, None] - centroids) ** 2).sum(2)
    ids = [i for i, _ in kept]
    return sorted(zip(map(str, ids), distance.argmin(1).tolist(), distance.min(1).tolist(), strict=True)), centroids.tolist()


def test_clusters_equal_a_full_comparison(spark):
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(5, 64))
    rows = [(i, (middles[i % 5] + rng.normal(scale=0.4, size=64)).tolist()) for i in range(300)]
    rows += [(300 + i, middles[0].tolist()) for i in range(100)]  # one vector many times
    rows += [(7, rows[8][1]), (None, rows[9][1]), (500, None), (501, []), (502, [1.0] * 63), (503, [float("nan")] * 64)]
    rows += [(504, [float("inf")] + [0.0] * 63), (505, [None] + [0.0] * 63), (506, [900.0] * 64)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, cluster int")
    found, centroids = centroid_clusters.cluster_vectors(table)
    expected, places = _clusters(rows)
    assert centroids == places
    assert sorted((str(r[0]), r[1], r[2]) for r in found.collect()) == expected
    report = centroid_clusters.cluster_report(spark, table).collect()
    assert len(report) == len(expected)
    assert {r["inertia"] for r in report} == {sum(d for *_, d in expected)}
    per_cluster = collections.Counter()
    for _, cluster, distance in expected:
        per_cluster[cluster] += distance
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in places]
    assert all((r["cluster_inertia"], r["centroid_sha256"]) == (per_cluster[r["cluster"]], names[r["cluster"]]) for r in report)


def test_few_cells_leave_several_centroids_open_and_still_find_the_nearest():
    rng = np.random.default_rng(3)
    points, centroids = rng.integers(-30, 30, (500, 6)), rng.integers(-30, 30, (9, 6))
    bounds = np.tile([-30, *[0] * (centroid_clusters.CELLS - 1), 30], (6, 1))  # two cells in use
    tables = centroid_clusters.distance_tables(centroids, bounds)
    chosen, compared = centroid_clusters.nearest(centroid_clusters.pack_cells(points, bounds), points, centroids, tables)
    assert compared > 0
    assert chosen.tolist() == ((points[:, None] - centroids) ** 2).sum(2).argmin(1).tolist()


def test_tables_without_vectors_have_no_clusters(spark):
    for rows in ([], [(1, None)]):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        assert centroid_clusters.cluster_report(spark, table).collect() == []


def test_vectors_beyond_the_largest_size_are_refused(spark):
    with pytest.raises(ValueError, match="must stay below"):
        centroid_clusters.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64)], "vec_id long, embedding array<double>"))


def _trie(rows):
    turns = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    rebuilt = {}
    for conv, own in turns.items():
        taken = zlib.crc32(str(conv).encode()) % 9
        rebuilt[conv] = [t[2:] for t in sorted(turns.get(conv - conv % 5, []))[:taken] + sorted(own)[taken:]]
    members = collections.defaultdict(list)
    for conv, sequence in rebuilt.items():
        for depth in range(len(sequence) + 1):
            members[tuple(sequence[:depth])].append(conv)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node)).encode()).hexdigest())
        for node, convs in members.items()
    }


@pytest.mark.parametrize("piece_bits", [12, 6])  # the second joins conversations from several pieces
def test_trie_equals_a_walk_over_all_prefixes(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(conversation_trie, "PIECE_BITS", piece_bits)
    rng = random.Random(3)
    # Made-up turns: few different texts, so that conversations share beginnings.
    rows = [(c, t, "user", rng.choice("ab") * (1 + (t > 2)), "x") for c in range(60) for t in range(rng.choice([1, 3, 9, 20]))]
    rows += [(100 + c, t, "user", "é" if t < 60 * c else f"part {c}", None) for c in range(5) for t in range(260)]
    rows += [(200, None, None, None, None), (200, None, "user", None, None), (201, 3, "user", "same turn", None), (201, 3, "user", "again", None)]
    rows += [(202, 1, "user", "repeated", None)] * 5 + [(None, 1, "user", "no conversation", None)]
    found = conversation_trie.conversation_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == _trie(rows)


def test_trie_of_turnless_conversations_and_of_none(spark):
    short = next(c for c in range(1, 500) if c % 5 and zlib.crc32(str(c).encode()) % 9 > 1)
    rows = [(short, 1, "user", "never used", None)]
    assert {tuple(r) for r in conversation_trie.conversation_trie(spark.createDataFrame(rows, TURNS)).collect()} == _trie(rows)
    assert conversation_trie.conversation_trie(spark.createDataFrame([], TURNS)).collect() == []
