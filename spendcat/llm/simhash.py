"""Near-duplicate texts by SimHash fingerprints, found with BK-trees.

Two fingerprints that differ in at most r bits agree on whole blocks of bits, however the differences
fall. Fingerprints are therefore dealt into buckets by the value of some blocks, each bucket gets a
BK-tree, and every fingerprint of the bucket walks it, following only edges within the radius. Trees of
many buckets form a shard, which one task builds and searches at a time with numpy.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spendcat.llm.texts import add_columns
from spendcat.operators.graph import linked_components

BITS = 64
SEED = 42
BUCKET_ROWS = 500
SHARD_ROWS = 20_000
QUERY_ROWS = 1024


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash over word shingles, repeats included: a bit is set if it is set in over half of their hashes.

    Letters A-Z are lower-cased. A text of fewer words is one shingle; one without words gives zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = (b" ".join(words[i : i + shingle_words]) for i in range(max(1, len(words) - shingle_words + 1)))
    hashes = np.array([xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start : start + (1 << 14)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


class Trees:
    """One BK-tree for each bucket of a shard, in flat arrays.

    A bucket's first value is its root. All values under a node reach it in the same step, so the trees grow
    level by level: the first value at a new distance from its node becomes that node's child."""

    def __init__(self, values: np.ndarray, buckets: np.ndarray):
        self.values = values
        _, first, bucket = np.unique(buckets, return_index=True, return_inverse=True)
        self.roots = node = first[bucket]
        node = node.copy()
        waiting = np.flatnonzero(node != np.arange(len(values)))
        edges, children = [], []
        while len(waiting):
            distance = np.bitwise_count(values[waiting] ^ values[node[waiting]])
            edge, new, at = np.unique(node[waiting] * (BITS + 1) + distance, return_index=True, return_inverse=True)
            edges.append(edge)
            children.append(waiting[new])
            node[waiting] = waiting[new][at]
            waiting = waiting[node[waiting] != waiting]
        edges, children = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (edges, children))
        order = np.argsort(edges)
        self.edges, self.children = edges[order], children[order]

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, match) of positions, each query searched for in its own bucket's tree."""
        found, nodes = [], self.roots[queries]
        while len(queries):
            distance = np.bitwise_count(self.values[queries] ^ self.values[nodes]).astype(np.int64)
            near = distance <= radius
            found.append((queries[near], nodes[near]))
            edge = nodes * (BITS + 1) + distance
            low = np.searchsorted(self.edges, edge - np.minimum(radius, distance))
            high = np.searchsorted(self.edges, edge + np.minimum(radius, BITS - distance), side="right")
            width = high - low
            queries = np.repeat(queries, width)
            nodes = self.children[np.repeat(low - np.cumsum(width) + width, width) + np.arange(width.sum())]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each position to the least one it is connected to, in place of all pairs."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            moved = np.flatnonzero(label != np.arange(n))
            return label[moved], moved
        label = new


def _block_keys(value: Column, radius: int, agreeing: int) -> Column:
    """A hash for every choice of `agreeing` blocks out of radius + agreeing, one of which two values within
    the radius share."""
    bounds = [BITS * i // (radius + agreeing) for i in range(radius + agreeing + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(bounds, bounds[1:], strict=False)]
    chosen = [sum(c) for c in combinations(masks, agreeing)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in chosen]
    return F.array(*(F.xxhash64(F.lit(i), value.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))


def link_fingerprints(nodes: DataFrame, radius: int = 4) -> DataFrame:
    """Edges `src`, `dst` that connect every two nodes whose fingerprints differ in at most `radius` bits, in
    one step or over others that are connected too. `nodes` has `node` and a distinct `fingerprint` (long).

    The more fingerprints there are, the more blocks must agree, which keeps buckets small at any size. A
    bucket that is still large is cut into parts, and every two parts meet in a bucket of their own."""
    total = nodes.count()
    agreeing = 1
    while total / 2 ** (BITS * agreeing / (radius + agreeing)) > BUCKET_ROWS / 2:
        agreeing += 1
    keyed = nodes.select("node", "fingerprint", F.explode(_block_keys(F.col("fingerprint"), radius, agreeing)).alias("b"))
    sizes = keyed.groupBy("b").count().filter("count > 1")
    parts = F.ceil(F.col("count") / BUCKET_ROWS)
    part = F.pmod(F.xxhash64("fingerprint", "b"), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda i: i != F.col("part"))
    pair = F.transform(others, lambda i: F.xxhash64("b", F.least(i, "part"), F.greatest(i, "part")))
    dealt = (
        keyed.join(sizes.select("b", parts.alias("parts")), "b")
        .withColumn("part", part)
        .select("node", "fingerprint", F.explode(F.when(F.col("parts") == 1, F.array("b")).otherwise(pair)).alias("b"))
    )
    rows = sizes.agg(F.sum(F.col("count") * F.greatest(parts - 1, F.lit(1)))).first()[0] or 1
    shards = ceil(rows / SHARD_ROWS)
    node_type = nodes.schema["node"].dataType.simpleString()

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["b", "node"])
        trees, node = Trees(rows["fingerprint"].to_numpy().view(np.uint64), rows["b"].to_numpy()), rows["node"].to_numpy()
        blocks = np.array_split(np.arange(len(rows)), ceil(len(rows) / QUERY_ROWS))
        a, b = (np.concatenate(x) for x in zip(*(trees.search(q, radius) for q in blocks), strict=True))
        least, member = spanning_links(len(rows), a, b)
        return pd.DataFrame({"src": node[member], "dst": node[least]})

    by_shard = dealt.groupBy(F.pmod("b", F.lit(shards)).alias("shard"))
    return by_shard.applyInPandas(links, f"src {node_type}, dst {node_type}")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """`key`, `fingerprint` (long) and `component_id` of every row: the least key that is reachable over
    fingerprints at most `radius` bits apart.

    Texts without words share fingerprint zero and are linked like any others. Keys are expected to be
    unique: texts that share a key may be taken for linked. A row without a key gets its component from rows
    with the same fingerprint, and null if none of them has a key."""

    def make():
        return lambda texts: [(fingerprint(t, shingle_words),) for t in texts]

    marked = add_columns(docs.select(F.col(key).alias("node"), F.col(text).alias("text")), "text", "fingerprint bigint", make)
    marked = marked.select("node", "fingerprint").checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("node").alias("node")).checkpoint()
    components = linked_components(link_fingerprints(distinct.dropna(), radius))
    named = distinct.join(components.withColumnRenamed("id", "node"), "node", "left")
    named = named.select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select(F.col("node").alias(key), "fingerprint", "component_id")
