"""Ranked search, vector near-copies and manifests against plain versions, on small rows that the tests build."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from furlong.llm.manifest import proven
from furlong.llm.ranked_search import best_documents
from furlong.llm.vector_copies import near_vectors

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))


def ranked(texts, searches, k):
    docs = [(i, terms(t)) for i, t in enumerate(texts) if terms(t)]
    n, total, df = len(docs), sum(sum(c.values()) for _, c in docs), Counter(t for _, c in docs for t in c)
    out = []
    for item, text in searches:
        scores = []
        for i, c in docs:
            m = 25 + 75 * sum(c.values()) * n // total
            scores.append((sum(r * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                               for t, r in terms(text).items() if t in c), -i))
        out += [(item, rank, -i, s) for rank, (s, i) in enumerate(sorted(scores, reverse=True)[:k], 1) if s > 0]
    return sorted(out)


def test_ranked_search_matches_a_plain_one(spark):
    rng = random.Random(1)
    say = lambda n: " ".join(rng.choice(["Der", "x1", "été", "a-b", "É", "日本", "w", "z_z"]) + str(int(rng.expovariate(0.05))) * rng.randint(0, 1) for _ in range(n))
    texts = [None, "", " .,! ", "x", *(say(rng.randint(1, 60)) for _ in range(300)), say(20_000)]
    texts += [texts[10]] * 15  # equal scores
    searches = [(i, say(rng.randint(1, 30))) for i in range(40)] + [(50, None), (51, ""), (52, "nowhere"), (53, texts[10]), (54, say(3000))]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, score int, item int").repartition(3)
    items = spark.createDataFrame(searches, "item_id long, text string")
    got = sorted(tuple(r) for r in best_documents(docs, items, k=7).collect())
    assert got == ranked(texts, searches, 7)
    assert best_documents(docs.limit(0), items).count() == 0 and best_documents(docs, items.limit(0)).count() == 0


def test_ranked_search_with_repeated_and_missing_keys(spark):
    docs = spark.createDataFrame([(None, "cat dog"), (5, "cat dog"), (5, "cat dog"), (7, "bird")], "doc_id long, text string")
    rows = best_documents(docs, spark.createDataFrame([(1, "cat")], "item_id long, text string")).orderBy("rank").collect()
    assert [(r["rank"], r["doc_id"]) for r in rows] == [(1, 5), (2, 5), (3, None)] and len({r["score"] for r in rows}) == 1


def brute_links(vectors):
    """Links by row, and each row's component, by comparing all pairs."""
    good = [i for i, v in enumerate(vectors) if v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links = [0] * len(vectors)
    group = np.arange(len(vectors))
    for size in {len(vectors[i]) for i in good}:
        mine = np.array([i for i in good if len(vectors[i]) == size])
        v = np.array([vectors[i] for i in mine], float)
        v /= np.abs(v).max(1, keepdims=True)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        near = v @ v.T >= 0.9
        for i, n in zip(mine, near.sum(1)):
            links[i] = int(n) - 1
        while True:
            least = np.array([group[mine[row]].min() for row in near])
            if (least == group[mine]).all():
                break
            group[mine] = least
    return links, group.tolist()


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    say = lambda n, size=32: rng.standard_normal((n, size))
    made = [*say(500)]
    for centre in say(150):  # pairs down to the least similarity that links
        made += [centre + rng.uniform(0, 0.4) * say(1)[0] for _ in range(rng.integers(2, 6))]
    hot = say(1)[0]
    made += [hot + rng.uniform(0, 0.35) * say(1)[0] for _ in range(2500)] + [hot] * 300  # a group larger than a task takes, partly equal
    vectors = [v.tolist() for v in rng.permutation(np.array(made))]
    vectors += [None, [], [0.0] * 32, [math.nan] * 32, [math.inf] * 32, [None] + [1.0] * 31, [1.0] * 7, [2.0] * 7, [1e-200] * 32, [1e200] * 32]
    links, group = brute_links(vectors)
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, row int, component int")
    got = {r["vec_id"]: r for r in near_vectors(table).collect()}
    assert len(got) == len(vectors) and all(r["n_links"] <= links[i] and r["kept"] == (r["component_id"] == i) for i, r in got.items())
    assert sum(r["n_links"] for r in got.values()) >= 0.99 * sum(links)
    assert sum(got[i]["component_id"] == group[i] for i in got) >= 0.99 * len(got)
    assert near_vectors(table.limit(0)).count() == 0


def test_near_vectors_with_repeated_and_missing_keys(spark):
    rows = near_vectors(spark.createDataFrame([(4, [1.0, 0.0]), (4, [1.0, 0.1]), (None, [1.0, 0.0]), (3, [0.0, 1.0])], "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"], r["kept"]) for r in rows) == [(0, 2, 4, False), (3, 0, 3, True), (4, 2, 4, True), (4, 2, 4, True)]


def plain_tree(nodes):
    """The top of a tree over these hashes, and for each what stands before and after it on every level."""
    digest = lambda xs: hashlib.sha256("".join(xs).encode()).hexdigest()
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place // 16 * 16
            proofs[i].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 16])))
            at[i] = place // 16
        nodes = [digest(nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def leaf(*values):
    return hashlib.sha256("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values).encode()).hexdigest()


@pytest.mark.parametrize("sizes", [[1], [16, 1], [4096, 17], [4097, 2, 1], [9000, 300] + [1] * 20])
def test_manifests_match_a_plain_tree(spark, sizes):
    rows = [(1000 * s + i if s else 7 * i, f"té {i}" if i % 9 else None, None if s == 1 else f"s{s}") for s, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, source string, node string, branch string").repartition(5)
    changed = F.col("doc_id") % 3 == 0
    got = {(r["doc_id"], r["leaf"]): r for r in proven(docs, ("doc_id", "source", "text"), found={"text": F.when(changed, F.upper("text")).otherwise(F.col("text"))}).collect()}
    by = {}
    for key, text, source in sorted(rows, key=lambda r: r[0]):
        by.setdefault(source, []).append((key, text, leaf(key, source, text)))
    order = sorted(by, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: plain_tree([x[2] for x in by[s]]) for s in order}
    root, above = plain_tree([tops[s][0] for s in order])
    assert len(got) == len(rows)
    for source, upper in zip(order, above):
        for (key, text, own), lower in zip(by[source], tops[source][1]):
            r = got[key, own]
            assert (r["subroot"], r["root"]) == (tops[source][0], root)
            assert [tuple(x) for x in r["proof"]] == lower + upper
            assert (r["folded_root"] == root) == (key % 3 != 0 or text is None)


def test_manifests_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a", "s"), (None, None, "s"), (3, "b", None), (3, "b", None)], "doc_id long, text string, source string")
    rows = proven(docs, ("doc_id", "text")).collect()
    assert len(rows) == 4 and len({r["root"] for r in rows}) == 1 and all(r["folded_root"] == r["root"] for r in rows)
    assert proven(docs.limit(0), ("doc_id", "text")).count() == 0
