"""Connected components and near-duplicate texts against brute force on rows built here."""

import itertools
import random

from pyspark.sql import functions as F

from spendcat.operators.graph import component_sizes, connected_components
from spendcat.operators.neardup import greatest_similarity, near_duplicate_pairs, shingle_bits, shingles


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_long_chain_folds_in_few_rounds(spark, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame

    # Ids rise towards the middle from both ends, so neither end is the least of its neighbours' neighbours.
    chain = [*range(0, 400, 2), *range(399, 0, -2)]
    checkpoints, plain = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *a: checkpoints.append(1) or plain(df, *a))
    edges = spark.createDataFrame(list(zip(chain, chain[1:], strict=False)), "src int, dst int")
    labels = connected_components(spark.range(400), edges).collect()
    assert len(labels) == 400 and {r["component"] for r in labels} == {0}
    assert len(checkpoints) < 1 + 2 * 20


def test_connected_components_match_union_find(spark):
    # A long chain, a star, a cycle, an isolated node and a self link.
    chain = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(20)]
    star = [("hub", f"s{i}") for i in range(10)]
    cycle = [("x1", "x2"), ("x2", "x3"), ("x3", "x1")]
    edges = chain + star + cycle + [("self", "self")]
    nodes = sorted({n for e in edges for n in e} | {"alone"})
    labels = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    got = {r["id"]: (r["component"], r["size"]) for r in component_sizes(labels, "size").collect()}
    assert got == _components(nodes, edges)


def _jaccard(a, b):
    def sh(t):
        w = t.upper().split()
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}

    x, y = sh(a), sh(b)
    return len(x & y) / len(x | y)


def test_near_duplicates_against_all_pairs(spark):
    base = "repair and maintenance of heating ventilation and air conditioning systems at the federal building"
    texts = {
        "k1": base,
        "k2": base + " annex",
        "k3": base.replace("federal", "county"),
        "k4": "  " + base.upper() + "\t",
        "k5": "office chairs and desks for the regional office in the north",
        "k6": "office chairs and desks for the regional office in the south",
        "k7": "short text here",
        "k8": None,
        "k9": base,
    }
    df = spark.createDataFrame(list(texts.items()), "contract_transaction_unique_key string, award_description string")
    got = {(r["key_a"], r["key_b"]): r["similarity"] for r in near_duplicate_pairs(df).collect()}
    expected = {}
    for (ka, ta), (kb, tb) in itertools.combinations(sorted(texts.items()), 2):
        if ta is None or tb is None or len(ta.split()) < 5 or len(tb.split()) < 5:
            continue
        j = _jaccard(ta, tb)
        if j >= 0.7:
            expected[(ka, kb)] = j
    assert set(got) <= set(expected)
    strong = {p for p, j in expected.items() if j >= 0.9}
    assert strong <= set(got)
    for pair, sim in got.items():
        assert abs(sim - expected[pair]) < 1e-12


def test_similarity_bound_drops_unlike_texts_only(spark):
    pick = random.Random(5)
    base = [" ".join(pick.choices("abcdefghij", k=pick.randrange(5, 80))) for _ in range(40)]
    texts = base + [t + " k" for t in base] + [t[4:] + " l" for t in base]
    df = spark.createDataFrame([(i, t, t.split()) for i, t in enumerate(texts)], "id int, text string, words array<string>")
    sets = df.select("id", "text", shingles(F.col("words")).alias("sh"))
    sets = sets.select("id", "text", F.size("sh").alias("size"), shingle_bits(F.col("sh")).alias("bits")).cache()
    pairs = sets.alias("a").join(sets.alias("b"), F.col("a.id") < F.col("b.id"))
    pairs = pairs.select("a.text", F.col("b.text").alias("other"), greatest_similarity("a", "b").alias("bound")).collect()
    exact = [_jaccard(p.text, p.other) for p in pairs]
    assert all(p.bound >= j - 1e-12 for p, j in zip(pairs, exact, strict=True))
    unlike = [p.bound < 0.7 for p, j in zip(pairs, exact, strict=True) if j < 0.3]
    assert sum(unlike) > 0.9 * len(unlike)


def test_vendor_clusters_against_union_find(spark):
    from spendcat.plans.analytics import vendor_clusters

    # Made-up vendor names: case, spacing and tab variants, a shared award, and an unrelated name.
    rows = [
        ("Acme Inc", "A1"), ("ACME  INC", "A2"), (" acme inc\t", "A3"), ("Acme Holdings", "A3"),
        ("Zenith Ltd", "B1"), ("zenith ltd", None), ("Lone Vendor", "C1"), (None, "A1"), ("Straße GmbH", "D1"),
        ("STRASSE GMBH", "D2"),
    ]
    archive = spark.createDataFrame(rows, "recipient_name string, award_id_piid string")
    got = {r["recipient_name"]: (r["cluster_id"], r["cluster_size"]) for r in vendor_clusters(archive).collect()}

    def norm(n):
        return " ".join(n.upper().split())

    names = sorted({n for n, _ in rows if n is not None})
    edges = [(a, b) for a in names for b in names if a < b and norm(a) == norm(b)]
    by_award = {}
    for n, a in rows:
        if n is not None and a is not None:
            by_award.setdefault(a, []).append(n)
    for group in by_award.values():
        edges += [(group[0], other) for other in group[1:]]
    comps = _components(names, edges)
    expected = {}
    for n in names:
        members = [m for m in names if comps[m][0] == comps[n][0]]
        expected[n] = (min(norm(m) for m in members), len(members))
    assert got == expected
