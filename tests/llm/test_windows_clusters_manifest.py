"""Repeated word windows, exact clusters and Merkle witnesses against plain versions on small rows."""

from __future__ import annotations

import math
import os
import random
from hashlib import sha256
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import centroids, merkle, substring_dedup
from ledgerline.llm.staging import stage

DOCS = "doc_id long, text string, rank string"  # rank clashes with a name the operator uses


def check_windows(spark, rows, width):
    first = {}
    order = lambda doc: (doc is None, doc)
    for doc, text in sorted(rows, key=lambda r: order(r[0])):
        words = (text or "").split(" ")
        for i in range(len(words) - width + 1):
            first.setdefault(tuple(words[i : i + width]), order(doc))
    want = []
    for doc, text in rows:
        words = [w for w in (text or "").split(" ") if w]
        gone = set()
        for i in range(len(words) - width + 1):
            if first[tuple(words[i : i + width])] < order(doc):
                gone |= set(range(i, i + width))
        want.append((doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = substring_dedup.drop_repeated_windows(spark.createDataFrame([(*r, "x") for r in rows], DOCS), width=width)
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_windows_match_a_plain_version(spark):
    rng, width = random.Random(1), 10
    passages = [[rng.choice("abcdé") * rng.randint(1, 3) for _ in range(40)] for _ in range(3)]
    rows = [(None, "x " * 15 + "end"), (None, "x " * 15 + "end"), (50, None), (51, ""), (52, "one"), (53, "x " * 15 + "end")]
    for doc in rng.sample(range(40), 40):
        passage = rng.choice(passages)
        own = [str(rng.randrange(10**6)) for _ in range(rng.randint(0, 30))]
        rows.append((doc, " ".join(own + passage[rng.randrange(20) :] + own[:5])))
    rows += [(7, rows[10][1]), (7, rows[10][1])]  # one id on several rows
    check_windows(spark, rows, width)


def test_a_full_sketch_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "in_bitmap", lambda _, cells: np.ones(cells.shape, bool))
    text = " ".join(map(str, range(30)))
    check_windows(spark, [(1, text), (2, "new " + text), (3, " ".join(map(str, range(100, 140))))], 10)


def test_whole_copies_take_less_disk_than_their_text(spark, monkeypatch):
    sizes = []

    def measured(df, name):
        table = stage(df, name)
        sizes.extend(os.path.getsize(urlparse(file).path) for file in table.inputFiles())
        return table

    monkeypatch.setattr(substring_dedup, "stage", measured)
    text = " ".join(map(str, range(100_000, 120_000)))
    docs = spark.createDataFrame([(doc, text, "x") for doc in range(5)], DOCS).repartition(5, "doc_id")
    removed = {r.doc_id: r.n_removed for r in substring_dedup.drop_repeated_windows(docs).collect()}
    assert removed == {0: 0} | dict.fromkeys(range(1, 5), 20_000)
    assert sum(sizes) < 5 * len(text) / 2


def test_white_space_other_than_blanks_parts_words(spark):
    docs = spark.createDataFrame([(1, "a\tb\n\vc\f\r d e", "x")], DOCS)
    assert tuple(substring_dedup.drop_repeated_windows(docs, width=2).first()) == (1, 4, 0, "a b c d e")


def plain_clusters(vectors, k, rounds):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    order = sorted(whole, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())
    centers = [whole[i] for i in order[:k]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    for turn in range(rounds + 1):
        near = {i: min((square(v, c), n) for n, c in enumerate(centers)) for i, v in whole.items()}
        for n in range(len(centers)) if turn < rounds else ():
            own = [whole[i] for i in whole if near[i][1] == n]
            centers[n] = [sum(c) // len(own) for c in zip(*own, strict=True)] if own else centers[n]
    return near, centers


def test_clusters_match_a_plain_version(spark):
    rng = random.Random(2)
    vectors = {i: [rng.gauss(i % 3, 1), rng.gauss(-2, 0.5), rng.uniform(-1, 1)] for i in range(60)}
    vectors |= {i: [0.5, 0.25, -0.001] for i in range(60, 90)}  # many equal vectors
    odd = [[1.0, None, 1.0], [1.0, 2.0], [math.nan, 1.0, 1.0], [1.0, math.inf, 1.0], [], None]
    rows = [(i, v, "x") for i, v in [*vectors.items(), *enumerate(odd, 100)]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string")
    got = centroids.cluster_vectors(table, dims=3, clusters=5, rounds=3).collect()
    near, centers = plain_clusters(vectors, 5, 3)
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == near
    for r in got:
        assert r.cluster_inertia == sum(d for d, c in near.values() if c == r.cluster)
        assert r.inertia == sum(d for d, _ in near.values())
        assert r.centroid_sha256 == sha256(",".join(map(str, centers[r.cluster])).encode()).hexdigest()


def test_far_vectors_do_not_overflow(spark):
    far = float(centroids.LARGEST)
    table = spark.createDataFrame([(1, [far] * 64), (2, [-far] * 64), (3, [-far] * 64), (4, [2 * far] * 64)], "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in centroids.cluster_vectors(table, clusters=1, rounds=0).collect()}
    assert set(got) == {1, 2, 3}
    assert max(r.distance for r in got.values()) == 64 * (2 * 256 * centroids.LARGEST) ** 2


def test_tables_without_rows(spark):
    assert substring_dedup.drop_repeated_windows(spark.createDataFrame([], DOCS)).count() == 0
    assert centroids.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert merkle.manifest(spark.createDataFrame([], "doc_id long, source string, leaf string")).count() == 0


digest = lambda *texts: sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes):
    """Root, and per leaf the (earlier, later) siblings of every level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for at in range(len(nodes)):
            run = at - at % 16
            for leaf in below[at]:
                paths[leaf].append((nodes[run:at], nodes[at + 1 : run + 16]))
        nodes, below = [digest(*nodes[a : a + 16]) for a in runs], [sum(below[a : a + 16], []) for a in runs]
    return nodes[0], paths


@pytest.mark.parametrize("size", [1, 2, 16, 17, 255, 256, 257])
def test_a_block_grows_like_a_plain_tree(size):
    leaves = [digest(str(i)) for i in range(size)]
    tree, witnesses = merkle.OpenTree(merkle.levels(size)), [[] for _ in leaves]
    for leaf, witness in zip(leaves, witnesses, strict=True):
        tree.append(leaf, [witness])
    tree.finish()
    root, paths = plain_tree(leaves)
    assert tree.root == root
    assert witnesses == [[[*a, merkle.OWN, *b] for a, b in path] for path in paths]


def test_manifest_matches_plain_trees(spark):
    sizes = {None: 3, "": 1, "B": 257, "a": 17, "é": 600}
    rows = [(i, s, digest(f"{s} {i}"), "x") for s, n in sizes.items() for i in range(n)]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string, root string")
    trees = [plain_tree([digest(f"{s} {i}") for i in range(n)]) for s, n in sizes.items()]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    folded = merkle.root_from(F.col("row.leaf"), F.col("witness")).alias("folded")
    got = {(r.row.source, r.row.doc_id): r for r in merkle.manifest(table).select("*", folded).collect()}
    assert len(got) == len(rows)
    for (source, size), (subroot, paths), top in zip(sizes.items(), trees, tops, strict=True):
        for i in range(size):
            r = got[source, i]
            assert (r.subroot, r.root, r.folded, r.row.root) == (subroot, root, root, "x")
            assert r.witness == ["".join([*a, merkle.OWN, *b]) for a, b in paths[i] + top]


def test_changed_copies_are_noticed(spark):
    rows = [(1, "s", "en", 2, "Ab", "ab"), (2, "s", "en", 2, "ab", "ab"), (3, None, None, None, None, None), (None, "s", "en", 0, None, ""), (2, "s", "en", 2, "ab", "ab")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received_text string")
    got = merkle.check_copies(docs).collect()
    assert sorted((str(r.doc_id), r.verified) for r in got) == [("1", False), ("2", True), ("2", True), ("3", True), ("None", False)]
    assert {r.leaf for r in got if r.doc_id == 3} == {digest("1:3----")}
