"""Nearest neighbours by inner product: a navigable small-world graph per shard.

Equal vectors are one node, which keeps as many of the smallest ids as an answer can hold.
Every vector gets one more component so that all of a shard have the same length; the
largest inner product with a query is then also the nearest point, and greedy walks over
the graph work.  A shard holds vectors of similar length only: next to a far longer one,
that component would leave no digits for the differences between the others.

A node's level is drawn from its vector.  Layers are built from the top: nodes enter a layer
in batches, each batch searches the layer as it is, and links go to near nodes in different
directions.  Layers are stored as flat neighbour arrays, one row per shard, and blocks of
queries visit every shard.  Searching answers approximately; scores are exact.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import settled

SHARD_ROWS = 12_000
QUERY_BLOCK = 4096
LINKS = 16
WIDTH = 96
_STEP = 4


def _inner(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Inner products of each query with its own list of vectors."""
    return np.matmul(vectors, queries[:, :, None])[:, :, 0]


def search_layer(points: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray,
                 width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` best nodes found for each query, best first: (nodes, inner products).

    All queries walk at the same time.  Each step follows the links of the best nodes
    not yet visited; a query is done when all nodes in its list are.  Missing nodes are -1.
    """
    n = len(queries)
    row = np.arange(n)[:, None]
    seen = np.zeros((n, len(points) + 1), bool)
    nodes = np.full((n, width), -1)
    near = np.full((n, width), -np.inf, np.float32)
    nodes[:, :entry.shape[1]] = entry
    near[:, :entry.shape[1]] = np.where(
        entry >= 0, _inner(points[entry], queries), -np.inf)
    seen[row, entry] = True
    done = nodes < 0
    active = np.arange(n)
    while len(active):
        rank = np.where(done[active], -np.inf, near[active])
        step = min(_STEP, width)
        pick = np.argpartition(-rank, step - 1, axis=1)[:, :step]
        here = np.arange(len(active))[:, None]
        usable = rank[here, pick] > -np.inf
        done[active[:, None], pick] = True
        found = np.where(usable[:, :, None], links[nodes[active[:, None], pick]], -1).reshape(len(active), -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[seen[active[:, None], found]] = -1
        seen[active[:, None], found] = True
        value = np.full(found.shape, -np.inf, np.float32)
        at, place = np.nonzero(found >= 0)
        value[at, place] = np.einsum("ed,ed->e", points[found[at, place]], queries[active[at]])
        every = np.concatenate([near[active], value], axis=1)
        best = np.argpartition(-every, width - 1, axis=1)[:, :width]
        near[active] = every[here, best]
        nodes[active] = np.concatenate([nodes[active], found], axis=1)[here, best]
        done[active] = np.concatenate([done[active], found < 0], axis=1)[here, best]
        nodes[near == -np.inf] = -1
        active = active[~done[active].all(axis=1)]
    order = np.argsort(-near, axis=1, kind="stable")
    return nodes[row, order], near[row, order]


def choose_links(points: np.ndarray, own: np.ndarray, nodes: np.ndarray, near: np.ndarray,
                 most: int) -> np.ndarray:
    """For each point, up to ``most`` of its candidates (best first) in different directions.

    A candidate is passed over while it is nearer to a chosen node than to the point; free
    places then go to the best of those.
    """
    n, width = nodes.shape
    between = np.matmul(points[nodes], points[nodes].transpose(0, 2, 1))
    chosen = np.zeros((n, width), bool)
    for k in range(width):
        blocked = (chosen[:, :k] & (between[:, k, :k] > near[:, k, None])).any(axis=1)
        chosen[:, k] = ~blocked & (nodes[:, k] >= 0) & (nodes[:, k] != own) & (chosen.sum(axis=1) < most)
    order = np.argsort(~chosen * 2 * width + ((nodes < 0) | (nodes == own[:, None])) * 4 * width
                       + np.arange(width), axis=1)[:, :most]
    row = np.arange(n)[:, None]
    return np.where(nodes[row, order] == own[:, None], -1, nodes[row, order])


def build_layer(points: np.ndarray, entries: np.ndarray, most: int, width: int = WIDTH // 2) -> np.ndarray:
    """Flat neighbour array of one layer; ``entries`` has a node near each point, or -1.

    Nodes enter in order, in batches at most as large as the layer already is.
    """
    n = len(points) - 1
    links = np.full((n + 1, most), -1)
    start = 0
    while start < n:
        stop = min(n, start + min(max(start, 256), 1024))
        batch = np.arange(start, stop)
        inner = points[batch] @ points[batch].T
        np.fill_diagonal(inner, -np.inf)
        take = min(width, len(batch))
        near_batch = np.argpartition(-inner, take - 1, axis=1)[:, :take]
        nodes, near = batch[near_batch], np.take_along_axis(inner, near_batch, 1)
        nodes = np.where(near == -np.inf, -1, nodes)
        if start:
            entry = np.where((entries[batch] >= 0) & (entries[batch] < start), entries[batch], 0)
            old, old_near = search_layer(points, links, points[batch], entry[:, None], width)
            nodes, near = np.hstack([nodes, old]), np.hstack([near, old_near])
        order = np.argsort(-near, axis=1)[:, :width]
        nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
        links[batch] = choose_links(points, batch, nodes, near, most)[:, :most] if nodes.shape[1] >= most \
            else np.pad(choose_links(points, batch, nodes, near, most), ((0, 0), (0, most - nodes.shape[1])),
                        constant_values=-1)
        _link_back(points, links, batch, most)
        start = stop
    return links.astype(np.int32)


def _link_back(points: np.ndarray, links: np.ndarray, batch: np.ndarray, most: int) -> None:
    """Let the neighbours of new nodes link to them, choosing anew where there is no room."""
    source, target = np.repeat(batch, most), links[batch].ravel()
    source, target = source[target >= 0], target[target >= 0]
    near = np.einsum("ed,ed->e", points[source], points[target])
    order = np.lexsort((-near, target))
    source, target = source[order], target[order]
    first = np.flatnonzero(np.diff(target, prepend=-1))
    place = np.arange(len(target)) - np.repeat(first, np.diff(first, append=len(target)))
    source, target, place = source[place < most], target[place < most], place[place < most]
    changed = np.unique(target)
    nodes = np.full((len(changed), 2 * most), -1)
    nodes[:, :most] = links[changed]
    at = np.searchsorted(changed, target)
    known = (nodes[at, :most] == source[:, None]).any(axis=1)
    nodes[at[~known], most + place[~known]] = source[~known]
    near = _inner(points[nodes], points[changed])
    near[nodes < 0] = -np.inf
    order = np.argsort(-near, axis=1)
    nodes, near = np.take_along_axis(nodes, order, 1), np.take_along_axis(near, order, 1)
    links[changed] = nodes[:, :most]
    full = nodes[:, most] >= 0
    links[changed[full]] = choose_links(points, changed[full], nodes[full], near[full], most)


def build_graph(points: np.ndarray, draws: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the top, each as (number of nodes, neighbour array).

    ``points`` end with a row of zeros that stands for a missing node; they must be in
    order of falling level, so that every layer is a prefix of the next.
    """
    levels = np.floor(-np.log(draws) / np.log(LINKS)).astype(int)
    layers = []
    for level in range(int(levels.max(initial=0)), -1, -1):
        size = int((levels >= level).sum())
        part = np.vstack([points[:size], points[-1:]])
        entries = _descend(points, layers, points[:size]) if layers else np.full(size, -1)
        layers.append((size, build_layer(part, entries, LINKS * (2 if level == 0 else 1))))
    return layers


def _descend(points: np.ndarray, layers: list, queries: np.ndarray) -> np.ndarray:
    """Node nearest to each query that a greedy walk through the layers finds."""
    found = []
    for start in range(0, len(queries), 1024):
        part = queries[start:start + 1024]
        entry = np.zeros((len(part), 1), np.int64)
        for size, links in layers:
            entry = search_layer(np.vstack([points[:size], points[-1:]]), links, part, entry, 8)[0][:, :1]
        found.append(entry[:, 0])
    return np.concatenate(found)


def _usable(vector: Column) -> Column:
    """No null, empty or zero vector, and none with null or non-finite components."""
    limit = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20,
                       shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best others found for rows where ``queries`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Unusable vectors and rows without id take
    no part; vectors are compared with those of the same dimension.  Repeated rows of an id
    count once.  Ties go to the smaller ``vec_id``.
    """
    usable = settled(vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<float>").alias("embedding"),
        F.coalesce(queries, F.lit(False)).alias("asks")).dropDuplicates(["vec_id"]))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = usable.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    # Lengths in a class differ by less than a factor of eight; length 1 is in the middle of one.
    length_class = F.floor((F.log2(square) + 3) / 6)
    sizes = sorted(usable.groupBy(length_class.alias("c")).count().collect())
    rows, shards, places = sum(n for _, n in sizes), 0, []
    for c, n in sizes:
        places += [F.lit(c), F.struct(F.lit(shards).alias("first"), F.lit(-(-n // shard_rows)).alias("n"))]
        shards += -(-n // shard_rows)
    place = F.create_map(*places)[length_class] if places else F.struct(F.lit(0).alias("first"), F.lit(1).alias("n"))
    sharded = nodes.withColumn("place", place).select(
        "vec_id", "embedding", F.size("embedding").alias("dimension"),
        (F.col("place.first") + F.pmod(F.xxhash64("embedding"), F.col("place.n"))).alias("shard"))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        ids = table.column("vec_id").to_numpy()
        flat = table.column("embedding").combine_chunks()
        raw = (flat if isinstance(flat, pa.Array) else flat.chunk(0)).flatten().to_numpy().reshape(len(ids), -1)
        order = np.lexsort((ids, *raw.T[::-1]))
        ids, raw = ids[order], raw[order]
        new = np.ones(len(ids), bool)
        new[1:] = (raw[1:] != raw[:-1]).any(axis=1)
        first = np.flatnonzero(new)
        copies = np.split(ids, first[1:])
        raw = raw[first]
        draws = np.random.default_rng(7).uniform(1e-9, 1, len(raw))
        order = np.argsort(draws)
        raw, copies = raw[order], [copies[i] for i in order]
        squares = (raw.astype(np.float64) ** 2).sum(axis=1)
        exponent = int(np.frexp(np.sqrt(squares.max()))[1])
        raw, squares = np.ldexp(raw, -exponent), np.ldexp(squares, -2 * exponent)
        extra = np.sqrt(squares.max() - squares)
        points = np.vstack([np.hstack([raw, extra[:, None]]), np.zeros(raw.shape[1] + 1)]).astype(np.float32)
        graph = pickle.dumps((points, exponent, copies, build_graph(points, draws[order])), protocol=5)
        return pa.table({"dimension": pa.array([key[0].as_py()], pa.int32()),
                         "shard": pa.array([key[1].as_py()], pa.int64()), "graph": pa.array([graph])})

    graphs = settled(sharded.groupBy("dimension", "shard").applyInArrow(
        build, "dimension int, shard long, graph binary"))
    blocks = (
        usable.where("asks").select("vec_id", "embedding", F.size("embedding").alias("dimension"))
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-rows // (20 * QUERY_BLOCK))))))
        .groupBy("dimension", "block").agg(F.collect_list(F.struct("vec_id", "embedding")).alias("asked"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(shards, 1) - 1).cast("long")))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for graph, asked in zip(batch.column("graph"), batch.column("asked")):
                points, exponent, copies, layers = pickle.loads(graph.as_py())
                ids = asked.values.field("vec_id").to_numpy()
                raw = np.stack(asked.values.field("embedding").to_numpy(zero_copy_only=False))
                for start in range(0, len(ids), 512):
                    yield _answers(points, exponent, copies, layers,
                                   ids[start:start + 512], raw[start:start + 512], k)

    found = graphs.join(blocks, ["dimension", "shard"]).select("graph", "asked").mapInArrow(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _answers(points: np.ndarray, exponent: int, copies: list[np.ndarray], layers: list, ids: np.ndarray,
             raw: np.ndarray, k: int) -> pa.RecordBatch:
    """The shard's ``k`` best ids for each query, scored in double precision.

    ``points`` are the vectors divided by two to the power of ``exponent``.
    """
    scaled = np.ldexp(raw, -np.frexp(np.abs(raw).max(axis=1, keepdims=True))[1])
    queries = np.hstack([scaled, np.zeros((len(raw), 1), np.float32)]).astype(np.float32)
    entry = _descend(points, layers[:-1], queries)[:, None] if len(layers) > 1 else np.zeros((len(raw), 1), int)
    nodes, _ = search_layer(points, layers[-1][1], queries, entry, max(WIDTH, 2 * k))
    rows = []
    for query, vector, found in zip(ids.tolist(), raw.astype(np.float64), nodes):
        found = found[found >= 0]
        scores = np.ldexp((points[found, :-1].astype(np.float64) * vector).sum(axis=1), exponent)
        members = [copies[i] for i in found]
        others = np.concatenate(members)
        scores = np.repeat(scores, [len(m) for m in members])
        keep = others != query
        others, scores = others[keep], scores[keep]
        order = np.lexsort((others, -scores))[:k]
        rows.append((np.full(len(order), query), others[order], scores[order]))
    return pa.record_batch([pa.array(np.concatenate(c), t) for c, t in zip(
        zip(*rows), (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])
