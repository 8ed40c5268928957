"""Clustering, benchmark overlap and the manifest against brute force on small odd inputs.

All texts, benchmark items and vectors here are made up for the tests.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from mandiflow.llm import benchmark_overlap, centroids, jobs, merkle_manifest


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ------------------------------------------------------------------ clusters


def _vectors():
    rng = random.Random(3)
    middles = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(5)]
    rows = [(i, [m + rng.gauss(0, 0.2) for m in middles[i % 5]], "x", 7) for i in range(400)]
    rows += [(1000 + i, rows[0][1], "x", 7) for i in range(60)]
    rows += [(None, rows[1][1], "x", 7), (5, rows[5][1], "x", 7)]
    flat = [0.0] * 63
    rows += [(2000, None, "x", 7), (2001, [], "x", 7), (2002, flat, "x", 7), (2003, [*flat, None], "x", 7)]
    rows += [(2004, [*flat, float("nan")], "x", 7), (2005, [*flat, float("-inf")], "x", 7), (2006, [*flat, 1e30], "x", 7)]
    return rows


_VECTOR_SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def _cluster_by_hand(rows):
    """Full search over all centroids, in Python integers."""
    kept = []
    for vec_id, x, *_ in rows:
        if x is not None and len(x) == 64 and all(v is not None and abs(v) < 1e9 for v in x):
            kept.append((vec_id, [int(64 * v // 1) for v in x]))
    centres = [x for _, x in sorted(((i, x) for i, x in kept if i is not None), key=lambda r: (_sha(f"1:{r[0]}"), r[1]))[:16]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), n) for n, c in enumerate(centres))

    for _ in range(3):
        groups = {}
        for _, x in kept:
            groups.setdefault(nearest(x)[1], []).append(x)
        centres = [[sum(c) // len(groups[n]) for c in zip(*groups[n])] if n in groups else old for n, old in enumerate(centres)]
    return [(i, *nearest(x)[::-1]) for i, x in kept], centres


def test_clusters_equal_a_full_search(spark, tmp_path):
    # Stored as 32-bit floats, so the expected values start from what is read back.
    spark.createDataFrame(_vectors(), _VECTOR_SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = [tuple(r) for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()]
    expected, centres = _cluster_by_hand(rows)
    inertia = {}
    for _, cluster, distance in expected:
        inertia[cluster] = inertia.get(cluster, 0) + distance
    total = sum(inertia.values())
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    got = sorted((tuple(r) for r in jobs.cluster_embeddings(spark, str(tmp_path)).collect()), key=key)
    wanted = [(i, c, d, inertia[c], total, _sha(",".join(map(str, centres[c])))) for i, c, d in expected]
    assert got == sorted(wanted, key=key)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 64), (2, [1.5] * 64)], "vec_id long, embedding array<float>")
    rows, centres = centroids.cluster(few)
    assert len(centres) == 2 and {r.distance for r in rows.collect()} == {0}
    rows, centres = centroids.cluster(few.where("vec_id > 2"))
    assert centres == [] and rows.collect() == [] and rows.columns == ["vec_id", "cluster", "distance"]


# --------------------------------------------------------- benchmark overlap


def _shared_words(texts, items, size=10):
    """Every window compared with every place of every document."""

    def split(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    windows = []
    for item, text in items:
        words = split(text)
        if words:
            windows += [(item, words[i : i + size]) for i in range(max(len(words) - size + 1, 1))]
    out = []
    for doc_id, text in texts:
        words, hit, found = split(text), set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item)
        out.append((doc_id, len(words), len(hit), sorted(found - {None})))
    return sorted(out, key=str)


def _overlap_case():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(12)] + ["Été", "日本", "x9"]

    def some(n):
        return " ".join(rng.choice(words) for _ in range(n))

    items = [(i, some(rng.randint(10, 40))) for i in range(25)]
    items += [(100, "only Three words"), (101, "two, WORDS"), (102, "single"), (103, None), (104, "?!"), (105, some(10))]
    items += [(1, items[1][1]), (106, items[2][1]), (None, items[3][1])]
    texts = [(i, some(rng.randint(0, 60))) for i in range(40)]
    texts += [(50 + i, f"{some(8)}! {items[i][1].upper().replace(' ', ' - ')} {some(9)}") for i in range(12)]
    texts += [(70, None), (71, ""), (72, "a single\nthing; single"), (73, "two words two words"), (74, "only three words")]
    texts += [(75, " ".join(items[4][1].split()[:9])), (None, items[5][1]), (None, "other"), (50, texts[40][1])]
    texts += [(76, (items[6][1] + " ") * 300), (77, "single " * 5000)]
    return texts, items


@pytest.mark.parametrize("block", [100_000, 60])
def test_benchmark_overlap_equals_brute_force(spark, block):
    texts, items = _overlap_case()
    # Extra columns whose names the operator uses itself.
    docs = spark.createDataFrame([(*r, 1, 2) for r in texts], "doc_id long, text string, items int, text_key int").repartition(3)
    bench = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, window int")
    rows = benchmark_overlap.find(docs, bench, block=block).collect()
    got = sorted(((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in rows), key=str)
    assert got == _shared_words(texts, items)


def test_benchmark_overlap_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in benchmark_overlap.find(docs, bench.where("item_id > 1")).collect()] == [(2, 0)]
    assert benchmark_overlap.find(docs.where("doc_id > 1"), bench).collect() == []


def test_benchmark_query(spark, tmp_path):
    texts, items = _overlap_case()
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = jobs.find_benchmark_passages(spark, str(tmp_path)).collect()
    wanted = [(i, n, hit, len(found), _sha(",".join(sorted(map(str, found)))), hit > 0) for i, n, hit, found in _shared_words(texts, items)]
    assert sorted(map(tuple, rows), key=str) == sorted(wanted, key=str)


# ------------------------------------------------------------------ manifest


def _tree(nodes):
    """Root and, per leaf, the siblings on its way there."""
    places, proofs = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            first = place // 8 * 8
            proofs[leaf] += "".join(nodes[i] for i in range(first, min(first + 8, len(nodes))) if i != place)
        nodes = [_sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
        places = [place // 8 for place in places]
    return nodes[0], proofs


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def test_manifest_equals_a_tree_in_memory(spark, tmp_path):
    # One language above 512 leaves, one of a full subtree, several of one leaf, and rows without one.
    rows = [(i, "en", f"Text {i}", i) for i in range(1300)] + [(i, "de", "é", 1) for i in range(2000, 2512)]
    rows += [(3000 + i, f"l{i}", None, 1) for i in range(9)] + [(4000, None, "-", 1), (None, None, None, 1), (4000, None, "-", 1)]
    leaf = merkle_manifest.row_digest("doc_id", "lang", "text").alias("digest")
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, level int").repartition(6)
    root = merkle_manifest.build(docs.select("doc_id", "lang", "level", leaf), f"{tmp_path}/manifest")
    siblings = F.array_join(F.transform("path", lambda run: F.concat(run["left"], run["right"])), "")
    proven = merkle_manifest.proofs(spark, f"{tmp_path}/manifest")
    got = proven.select("doc_id", "digest", "subroot", "root", siblings, merkle_manifest.fold(F.col("digest"), "path")).collect()

    languages = {}
    for doc_id, lang, text, _ in rows:
        order = (doc_id is not None, doc_id or 0)
        languages.setdefault(lang, []).append((order, _sha(_field(doc_id) + _field(lang) + _field(text)), doc_id))
    names = sorted(languages, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [_tree([digest for _, digest, _ in sorted(languages[name], key=lambda r: r[:2])]) for name in names]
    top, above = _tree([subroot for subroot, _ in trees])
    wanted = []
    for name, (subroot, proofs), rest in zip(names, trees, above):
        for (_, digest, doc_id), proof in zip(sorted(languages[name], key=lambda r: r[:2]), proofs):
            wanted.append((doc_id, digest, subroot, top, proof + rest, top))
    assert root == top
    assert sorted(map(tuple, got), key=str) == sorted(wanted, key=str)


def test_manifest_tells_an_altered_row(spark, tmp_path):
    rows = spark.range(20).selectExpr("id AS doc_id", "'en' AS lang", "sha2(string(id), 256) AS digest")
    merkle_manifest.build(rows, f"{tmp_path}/manifest")
    proven = merkle_manifest.proofs(spark, f"{tmp_path}/manifest")
    shown = F.when(F.col("doc_id") == 7, F.sha2(F.lit("another"), 256)).otherwise(F.col("digest"))
    assert [r.doc_id for r in proven.where(merkle_manifest.fold(shown, "path") != F.col("root")).collect()] == [7]


def test_manifest_of_an_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, lang string, digest string")
    assert merkle_manifest.build(empty, f"{tmp_path}/manifest") == ""
    assert merkle_manifest.proofs(spark, f"{tmp_path}/manifest").collect() == []
