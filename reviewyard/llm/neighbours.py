"""Approximate nearest neighbours: one hierarchical navigable small-world graph per shard.

A shard holds a bounded number of distinct directions. Its graph is a set of flat arrays: vectors
and, for each layer, a fixed number of neighbours per node. Queries search every shard in blocks,
and the shards' best results are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from reviewyard.llm.stored import Workspace

SHARD_VECTORS = 12_000
QUERY_BLOCK = 20_000  # queries that one task searches in one shard
NEIGHBOURS = 16  # per node and layer; twice as many in the lowest one
CANDIDATES = 64  # nearest nodes among which a node's neighbours are chosen
BEAM = 96  # nodes kept while searching the lowest layer


def _choose(vectors: np.ndarray, width: int) -> np.ndarray:
    """Neighbours of each node, -1 where there are fewer.

    A candidate is taken while it is nearer to the node than to any neighbour taken before, so
    that links leave dense groups. Free places then go to the nearest of the others.
    """
    size = len(vectors)
    count = min(CANDIDATES, size - 1)
    chosen = np.full((size, width), -1, np.int32)
    if count < 1:
        return chosen
    for start in range(0, size, 512):
        block = vectors[start:start + 512]
        near = block @ vectors.T
        near[np.arange(len(block)), np.arange(start, start + len(block))] = -np.inf
        who = np.argpartition(-near, count - 1, axis=1)[:, :count]
        score = np.take_along_axis(near, who, axis=1)
        order = np.argsort(-score, axis=1, kind="stable")
        who, score = np.take_along_axis(who, order, axis=1), np.take_along_axis(score, order, axis=1)
        between = np.einsum("icd,ied->ice", vectors[who], vectors[who])
        kept = np.zeros(who.shape, dtype=bool)
        for c in range(count):
            blocked = (kept & (between[:, c] > score[:, c, None])).any(axis=1)
            kept[:, c] = ~blocked & (kept.sum(axis=1) < width)
        best = np.argsort(~kept, axis=1, kind="stable")[:, :width]
        chosen[start:start + len(block), :best.shape[1]] = np.take_along_axis(who, best, axis=1)
    return chosen


def _link_back(chosen: np.ndarray, width: int) -> np.ndarray:
    """Add each link's reverse while the other node has room for it."""
    size = len(chosen)
    source, place = np.nonzero(chosen >= 0)
    target = chosen[source, place]
    order = np.lexsort((place, target))  # near neighbours first
    source, target = source[order], target[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target, side="left")
    out = np.full((size, 2 * width), -1, np.int32)
    out[:, :width] = chosen
    fits = rank < width
    out[target[fits], width + rank[fits]] = source[fits]
    return out


class Graph:
    """The layers of one shard, from the lowest to the highest."""

    def __init__(self, vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Each layer holds every sixteenth node of the one below, and their links."""
        layers, nodes = [], np.arange(len(vectors), dtype=np.int32)
        while True:
            width = 2 * NEIGHBOURS if not layers else NEIGHBOURS
            links = _link_back(_choose(vectors[nodes], width), width)
            layers.append((nodes, np.where(links >= 0, nodes[links], -1).astype(np.int32)))
            if len(nodes) <= NEIGHBOURS:
                return cls(vectors, layers)
            nodes = nodes[::NEIGHBOURS]

    def _beam(self, query: np.ndarray, layer: int, entries: list[tuple[float, int]], width: int) -> list[tuple[float, int]]:
        nodes, links = self.layers[layer]
        seen = np.zeros(len(self.vectors), dtype=bool)
        seen[[x for _, x in entries]] = True
        open_, best = [(-score, x) for score, x in entries], list(entries)
        heapq.heapify(open_)
        heapq.heapify(best)
        stride = NEIGHBOURS ** layer  # the place of a node within its layer follows from its number
        while open_:
            score, node = heapq.heappop(open_)
            if len(best) >= width and -score < best[0][0]:
                break
            near = links[node // stride]
            near = near[near >= 0]
            near = np.unique(near[~seen[near]])
            seen[near] = True
            for found, x in zip((self.vectors[near] @ query).tolist(), near.tolist(), strict=True):
                if len(best) < width:
                    heapq.heappush(best, (found, x))
                elif found > best[0][0]:
                    heapq.heapreplace(best, (found, x))
                else:
                    continue
                heapq.heappush(open_, (-found, x))
        return best

    def search(self, query: np.ndarray, width: int = BEAM) -> np.ndarray:
        """The nodes near ``query`` that the search found, at most ``width``."""
        top = self.layers[-1][0]
        best = list(zip((self.vectors[top] @ query).tolist(), top.tolist(), strict=True))
        for layer in range(len(self.layers) - 1, -1, -1):
            best = self._beam(query, layer, best, width if layer == 0 else NEIGHBOURS)
        return np.array([x for _, x in best])

    def to_bytes(self) -> list[bytes]:
        return [links.tobytes() for _, links in self.layers]

    @classmethod
    def from_bytes(cls, vectors: np.ndarray, layers: list[bytes]) -> Graph:
        out, nodes = [], np.arange(len(vectors), dtype=np.int32)
        for data in layers:
            out.append((nodes, np.frombuffer(data, np.int32).reshape(len(nodes), -1)))
            nodes = nodes[::NEIGHBOURS]
        return cls(vectors, out)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


_GRAPH = "dimension int, shard int, vectors binary, ids binary, starts binary, layers array<binary>"


def _build(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("least", "ascending")])
    vectors = _matrix(rows.column("embedding"))
    graph = Graph.build(_units(vectors))
    ids = rows.column("ids").combine_chunks()
    counts = ids.value_lengths().to_numpy()
    return pa.table({
        "dimension": rows.column("dimension")[:1], "shard": rows.column("shard")[:1],
        "vectors": [vectors.tobytes()], "ids": [ids.flatten().to_numpy().astype(np.int64).tobytes()],
        "starts": [np.concatenate([[0], np.cumsum(counts)]).astype(np.int64).tobytes()],
        "layers": pa.array([graph.to_bytes()], pa.list_(pa.binary()))})


def _search_with(k: int):
    kinds = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(queries: pa.Table, graphs: pa.Table) -> pa.Table:
        if not queries.num_rows or not graphs.num_rows:
            return kinds.empty_table()
        row = graphs.slice(0, 1).to_pylist()[0]
        vectors = np.frombuffer(row["vectors"]).reshape(-1, row["dimension"])
        ids, starts = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["starts"], np.int64)
        graph = Graph.from_bytes(_units(vectors), row["layers"])
        own, wanted = queries.column("query_id").to_numpy(), _matrix(queries.column("embedding"))
        out: list[tuple[np.ndarray, ...]] = []
        for query_id, query, unit in zip(own, wanted, _units(wanted), strict=True):
            found = graph.search(unit)
            some = vectors[found]
            scores = some @ query / (np.linalg.norm(some, axis=1) * np.linalg.norm(query))
            counts = starts[found + 1] - starts[found]
            who = np.concatenate([ids[starts[x]:starts[x + 1]] for x in found])
            scores = np.repeat(scores, counts)
            other = who != query_id
            who, scores = who[other], scores[other]
            best = np.lexsort((who, -scores))[:k]
            out.append((np.full(len(best), query_id), who[best], scores[best]))
        return pa.table([np.concatenate(x) for x in zip(*out, strict=True)], schema=kinds)

    return search


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """Find the ``k`` rows with the largest cosine for every row that satisfies ``queries``.

    Reads ``vec_id`` (a distinct integer) and ``embedding``; other columns are ignored. A row is no
    neighbour of itself. Vectors that are null, empty or zero, or hold a null or non-finite
    component, take no part. Vectors of different length are never compared.

    Rows with the same vector are one node that keeps its ``k + 1`` smallest ids, as no result can
    hold more of them. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine
    in double precision; ties go to the smaller vec_id.
    """
    work = Workspace(vectors.sparkSession)
    rows = (vectors.where(usable(F.col("embedding")))
            .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", queries.alias("asks")))
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    nodes = work.keep(rows.select("vec_id", "embedding").withColumn("place", first).where(F.col("place") <= k + 1)
                      .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                      .select("embedding", "ids", F.element_at("ids", 1).alias("least"),
                              F.size("embedding").alias("dimension")), "nodes")
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))
    graphs = work.keep(nodes.withColumn("shard", F.pmod(F.xxhash64("least"), F.lit(shards)).cast("int"))
                       .groupBy("dimension", "shard").applyInArrow(_build, _GRAPH), "graphs")
    asked = rows.where("asks").select(F.col("vec_id").alias("query_id"), "embedding",
                                      F.size("embedding").alias("dimension"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                         F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"))
    copies = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["dimension", "shard", "block"]
    found = (asked.groupBy(*key).cogroup(copies.groupBy(*key))
             .applyInArrow(_search_with(k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
