"""Nearest vectors by inner product, from robustly pruned graphs searched by beam.

Vectors are dealt into shards of bounded size, and each shard gets a directed graph. A greedy
search for each vector proposes its neighbours; pruning keeps the nearest and drops those that a
kept one is much closer to, which leaves edges in diverse directions. A query walks the graph of
every shard with a beam of best vectors so far, and Spark merges what the shards return.

The graph works with distances. One more coordinate, which lifts every vector to the length of
the longest in its shard, makes the order by distance from a query the order by inner product.
A shard holds vectors of similar length only: next to one far longer, all others would look alike.
Scores are inner products of the original vectors in double precision.

Equal vectors are one node of the graph. A node carries its smallest ids, one more than a query
may return, which is all that any query could use of them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termrank.session import materialize

SHARD_ROWS = 4096
DEGREE = 32
BEAM = 64
SLACK = 1.2
QUERY_BLOCK = 20_000


Measure = Callable[[np.ndarray], np.ndarray]


def from_queries(points: np.ndarray, queries: np.ndarray) -> Measure:
    """Squared distances of the nodes in each row of ids from that row's query."""
    def measure(ids: np.ndarray) -> np.ndarray:
        away = points[ids] - queries[:, None, :]
        return np.einsum("rmd,rmd->rm", away, away)
    return measure


def beam_search(
    measure: Measure, queries: int, edges: np.ndarray, start: int, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes found for each query, nearest first, and all nodes it visited."""
    rows = np.arange(queries)
    ids = np.full((queries, beam), -1)
    ids[:, 0] = start
    far = np.where(ids < 0, np.inf, measure(ids))
    seen, open_, visited = np.zeros((queries, len(edges)), bool), ids >= 0, []
    seen[:, start] = True
    while open_.any():
        best = open_.argmax(axis=1)  # the first open one is the nearest
        going = open_[rows, best]
        open_[rows, best] = False
        at = np.where(going, ids[rows, best], -1)
        visited.append(at)
        new = np.where(going[:, None], edges[at], -1)
        new[seen[rows[:, None], new]] = -1
        r, c = np.nonzero(new >= 0)
        seen[r, new[r, c]] = True
        ids = np.concatenate([ids, new], axis=1)
        far = np.concatenate([far, np.where(new < 0, np.inf, measure(new))], axis=1)
        open_ = np.concatenate([open_, new >= 0], axis=1)
        order = np.argsort(far, axis=1, kind="stable")[:, :beam] + rows[:, None] * far.shape[1]
        ids, far, open_ = ids.take(order), far.take(order), open_.take(order)
    return ids, np.stack(visited, axis=1)


def prune(table: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, slack: float, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each node from its candidates (-1: none)."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == nodes[:, None]] = -1
    far = np.where(candidates < 0, np.inf, table[nodes[:, None], candidates])
    order = np.argsort(far, axis=1, kind="stable")
    candidates, far = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(far, order, axis=1)
    kept, count = np.full((len(nodes), degree), -1), np.zeros(len(nodes), int)
    # Nearest first, each candidate meets only those kept before it, until all nodes have their neighbours.
    for candidate, away in zip(candidates.T, far.T):
        live = np.isfinite(away) & (count < degree)
        if not live.any():
            break
        before = kept[:, : count.max()]
        apart = table.take(before * len(table) + candidate[:, None])
        live &= ~((slack**2 * apart <= away[:, None]) & (before >= 0)).any(axis=1)
        kept[live, count[live]] = candidate[live]
        count += live
    return kept


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BEAM, slack: float = SLACK, batch: int = 512) -> tuple[np.ndarray, int]:
    """Neighbours of each point (-1: none) and the node where searches start."""
    n, rng = len(points), np.random.default_rng(0)
    start = int(from_queries(points, points.mean(axis=0)[None, :])(np.arange(n)[None, :]).argmin())
    # All distances of a shard, 64 MB at its usual size: pruning compares most pairs many times.
    squares = np.einsum("nd,nd->n", points, points)
    table = np.maximum(squares[:, None] + squares - 2 * points @ points.T, 0)
    edges = rng.integers(0, n, (n, degree)) if n > 1 else np.full((1, degree), -1)
    for tight in (1.0, slack):
        order = rng.permutation(n)
        for nodes in np.split(order, range(batch, n, batch)):
            _, visited = beam_search(lambda ids: table.take(nodes[:, None] * n + ids), len(nodes), edges, start, beam)
            edges[nodes] = prune(table, nodes, np.concatenate([edges[nodes], visited], axis=1), tight, degree)
            source, target = np.repeat(nodes, degree), edges[nodes].ravel()
            by = np.argsort(target, kind="stable")[np.count_nonzero(target < 0) :]
            source, target = source[by], target[by]
            ends, first, many = np.unique(target, return_index=True, return_counts=True)
            for some in np.split(np.arange(len(ends)), range(batch, len(ends), batch)):
                back = np.full((len(some), many[some].max(initial=0)), -1)
                row = np.repeat(np.arange(len(some)), many[some])
                at = np.concatenate([np.arange(m) for m in many[some]]) if len(some) else row
                back[row, at] = source[np.repeat(first[some], many[some]) + at]
                edges[ends[some]] = prune(table, ends[some], np.concatenate([edges[ends[some]], back], axis=1), tight, degree)
    return edges, start


def unit_points(vectors: np.ndarray, lift: np.ndarray) -> np.ndarray:
    """Vectors with their lift as one more coordinate, all shrunk or stretched to length one."""
    points = np.column_stack([vectors, lift]).astype(np.float64)
    return (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)


def usable(embeddings: DataFrame) -> DataFrame:
    """Rows (vec_id, embedding) that can take part, written: finite, not zero, of the usual length."""
    whole = F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    fine = F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.where(whole & fine).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").distinct()
    rows = materialize(rows, "usable_vectors")
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual["n"] if usual else 0))


def build_index(rows: DataFrame, most: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The written index: one row per distinct vector with its shard, smallest ids and neighbours."""
    by_id = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    first = rows.withColumn("n", by_id).where(F.col("n") <= most + 1)
    nodes = materialize(first.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vector_nodes")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    # Lengths in a band differ by a factor of two at most; there are a few hundred bands at the very most.
    banded = nodes.withColumn("band", F.floor(F.log2(length)))
    before = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    sizes = banded.groupBy("band").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    bands = materialize(sizes.withColumn("first", F.coalesce(F.sum("shards").over(before), F.lit(0))), "vector_bands")
    shards = bands.agg(F.sum("shards")).first()[0] or 1
    shard = (F.col("first") + F.pmod(F.xxhash64("embedding"), F.col("shards"))).cast("int")

    def graph(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["embedding"]).astype(np.float64)
        squares = np.einsum("nd,nd->n", vectors, vectors)
        lift = np.sqrt(squares.max() - squares)
        edges, start = build_graph(unit_points(vectors, lift))
        return rows.assign(node=np.arange(len(rows)), lift=lift.astype(np.float32), edges=list(edges), start=start)

    schema = "shard int, embedding array<float>, ids array<bigint>, node int, lift float, edges array<int>, start int"
    dealt = banded.join(F.broadcast(bands), "band").select(shard.alias("shard"), F.col("embedding").cast("array<float>"), "ids")
    # A task for each shard: a shard is small, but its graph takes long to build.
    built = dealt.repartition(shards, "shard").groupBy("shard").applyInPandas(graph, schema)
    return materialize(built, "vector_index")


def nearest(embeddings: DataFrame, queries: DataFrame, most: int = 20, beam: int = BEAM, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``most`` nearest others found.

    Both inputs have ``vec_id`` and ``embedding``. Ties go to the smaller id. Null, zero and
    non-finite vectors take no part; repeated rows count once. No vectors give no rows.
    """
    index = build_index(usable(embeddings), most, shard_rows)
    asked = usable(queries)
    last, blocks = index.agg(F.max("shard")).first()[0] or 0, -(-asked.count() // QUERY_BLOCK) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    shard = F.explode(F.sequence(F.lit(0), F.lit(last))).alias("shard")
    sent = asked.select("vec_id", F.col("embedding").cast("array<float>"), block, shard)
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(nodes: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(nodes) and len(asked):
            nodes = nodes.sort_values("node")
            vectors, ids = np.stack(nodes["embedding"]), [i.tolist() for i in nodes["ids"]]
            points, edges = unit_points(vectors, nodes["lift"]), np.stack(nodes["edges"])
            for i in range(0, len(asked), 256):
                some = asked[i : i + 256]
                wanted = np.stack(some["embedding"])
                flat = unit_points(wanted, np.zeros(len(wanted)))  # a query's length doesn't change the order
                found, _ = beam_search(from_queries(points, flat), len(flat), edges, int(nodes["start"].iloc[0]), max(beam, most + 1))
                scores = np.einsum("qmd,qd->qm", vectors[found].astype(np.float64), wanted.astype(np.float64))
                best = []
                for query, near, score in zip(some["vec_id"], found.tolist(), scores.tolist()):
                    pairs = [(-s, v) for k, s in zip(near, score) if k >= 0 for v in ids[k] if v != query]
                    best += [(query, v, -s) for s, v in sorted(pairs)[:most]]
                out.append(pd.DataFrame(best, columns=["query_id", "vec_id", "score"]))
        return pd.concat(out)

    found = copies.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block")).applyInPandas(
        search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= most)
