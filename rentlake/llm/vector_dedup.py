"""Near-duplicate embeddings through small-world graphs.

Vectors are dealt over shards, and each shard is indexed by a hierarchical navigable
small-world graph (Malkov and Yashunin, 2016). Every vector searches every shard. Vectors that
no search of their own shard finds are compared directly. Searches get wider beams until an
audit against brute force finds their links complete; where the widest beam still misses some,
the whole shard is compared, so that a search's memory has a bound. Found links are verified by their exact cosine and
joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.common import connected_components, staged

#: Links of a vector in the graph, twice as many at the bottom; beam while building.
DEGREE = 12
BUILD_BEAM = 48

#: Vectors in one shard, at most, about; shards at least; vectors that search a shard in one task.
SHARD_ROWS = 50_000
MIN_SHARDS = 6
BLOCK_ROWS = 10_000

#: Searches that run side by side, audited ones among a task's, links these
#: must find, and the beams to start and to end with.
SIDE_BY_SIDE = 512
AUDITED = 64
RECALL = 0.99
FIRST_BEAM = 32
WIDEST_BEAM = 256


def embedding_groups(spark: SparkSession, vectors: DataFrame, min_cosine: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``n_links`` counts the other rows whose ``embedding`` has a cosine of ``min_cosine`` or
    more, in double precision; rows linked directly or over others share a component, named
    after its least ``vec_id``, which alone is kept. Vectors that are null or zero or hold null or
    non-finite components link with nothing, and vectors of different lengths not with each
    other. Equal vectors are searched once; repeated rows count as rows of their own.
    """
    number = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.abs(x.cast("double")))
    usable = F.col("embedding").isNotNull() & number.isNotNull() & ~F.isnan(number) & (number > 0) & (number < float("inf"))
    rows = staged(spark, vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding")), "vectors")
    distinct = staged(
        spark,
        rows.where("embedding is not null")
        .groupBy("embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .select(F.monotonically_increasing_id().alias("id"), "*"),
        "vectors-distinct",
    )
    found = staged(spark, _search(spark, distinct, min_cosine), "vector-links")
    members = connected_components(found.select(F.col("id").alias("a"), F.explode("near").alias("b")))
    classes = (
        distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(members.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .select("embedding", "component", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    named = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (
        rows.join(classes.join(named, "component").drop("first_id"), "embedding", "left")
        .withColumn("component_id", F.coalesce("component_id", "vec_id"))
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            "component_id",
            F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def _search(spark: SparkSession, distinct: DataFrame, min_cosine: float) -> DataFrame:
    """``id, links, near``: for each vector and shard with any, the rows linked to it and one
    vector of each group of links in the shard."""
    total = distinct.count()
    shards = max(MIN_SHARDS, -(-total // SHARD_ROWS))
    blocks = max(1, -(-total // BLOCK_ROWS))
    dealt = distinct.select(
        "id", "copies", "embedding", F.size("embedding").alias("length"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard")
    )
    graphs = staged(
        spark,
        dealt.groupBy("length", "shard").applyInPandas(
            _grapher(min_cosine), "length int, shard long, ids binary, copies binary, vectors binary, layers array<binary>, groups binary, hidden binary"
        ),
        "vector-graphs",
    )
    searches = dealt.select(
        "id", "embedding", "length", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("shard"),
    )
    keys = ("length", "shard", "block")
    return (
        graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
        .groupBy(*keys)
        .cogroup(searches.groupBy(*keys))
        .applyInPandas(_searcher(min_cosine), "id long, links long, near array<long>")
    )


class Graph:
    """Vectors of length 1 and, for each layer from the bottom, their neighbours (-1: none).
    ``hidden`` are vectors that searches miss and therefore compare directly."""

    def __init__(
        self, exact: np.ndarray, layers: list[np.ndarray], groups: np.ndarray | None = None, hidden: np.ndarray | None = None
    ):
        self.exact, self.vectors, self.layers, self.groups = exact, exact.astype(np.float32), layers, None
        self.hidden = np.zeros(0, np.int64) if hidden is None else hidden
        if groups is not None:
            self.set_groups(groups)

    @classmethod
    def build(cls, exact: np.ndarray) -> Graph:
        """Insert the vectors in batches: each batch searches the graph so far, and itself."""
        n = len(exact)
        height = np.minimum((-np.log(1 - np.random.default_rng(7).random(n)) / np.log(DEGREE)).astype(int), 8)
        height[:1] = height.max()
        layers = []
        for level in range(height.max() + 1):
            degree = DEGREE * (2 if level == 0 else 1)
            layers.append(np.full((n, degree), -1, np.int32))
        graph = cls(exact, layers)
        vectors = graph.vectors
        done = 0
        while done < n:
            batch = np.arange(done, min(n, done + min(SIDE_BY_SIDE, max(32, done))))
            within = vectors[batch] @ vectors[batch].T
            np.fill_diagonal(within, -2)
            entry = np.zeros((len(batch), 1), np.int64)
            for level in range(len(layers) - 1, -1, -1):
                here = height[batch] >= level
                if done:
                    found, cosines = graph.beam(vectors[batch], entry, BUILD_BEAM if here.any() else 4, level)
                    entry = np.where(found[:, :4] < 0, 0, found[:, :4])
                else:
                    found, cosines = np.full((len(batch), 1), -1), np.full((len(batch), 1), -2.0, vectors.dtype)
                if here.any():
                    inner = np.where(here[None, :], within, -2)[here]
                    near = np.argsort(-inner, axis=1)[:, :BUILD_BEAM]
                    inner = np.take_along_axis(inner, near, 1)
                    graph.link(
                        batch[here],
                        np.hstack([found[here], np.where(inner > -2, batch[near], -1)]),
                        level,
                    )
            done = batch[-1] + 1
        return graph

    def link(self, nodes: np.ndarray, candidates: np.ndarray, level: int) -> None:
        """Give the nodes their neighbours, and those the nodes."""
        layer = self.layers[level]
        layer[nodes] = self.choose(nodes, candidates, layer.shape[1])
        ends = layer[nodes]
        source, target = np.repeat(nodes, ends.shape[1]), ends.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        touched, first, counts = np.unique(target, return_index=True, return_counts=True)
        for i in range(0, len(touched), SIDE_BY_SIDE):
            some, start, count = (x[i : i + SIDE_BY_SIDE] for x in (touched, first, counts))
            offered = np.full((len(some), min(int(count.max()), 4 * layer.shape[1])), -1, np.int64)
            for k in range(offered.shape[1]):
                has = count > k
                offered[has, k] = source[start[has] + k]
            layer[some] = self.choose(some, np.hstack([layer[some], offered]), layer.shape[1])

    def choose(self, nodes: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
        """Up to ``degree`` neighbours, nearest first: half of the places go to candidates that
        are nearer to the node than to any chosen one, so groups of copies stay connected to
        the rest; the others to the nearest left."""
        cosines = np.einsum("nkd,nd->nk", self.vectors[candidates], self.vectors[nodes])
        cosines[(candidates < 0) | (candidates == nodes[:, None])] = -2
        order = np.argsort(-cosines, axis=1, kind="stable")[:, : max(BUILD_BEAM, 2 * degree)]
        candidates, cosines = np.take_along_axis(candidates, order, 1), np.take_along_axis(cosines, order, 1)
        v = self.vectors[candidates]
        between = v @ v.transpose(0, 2, 1)
        n, width = candidates.shape
        usable = cosines > -2
        # The same candidate may be offered twice; the later one is dropped.
        same = (candidates[:, :, None] == candidates[:, None, :]) & np.tri(width, k=-1, dtype=bool)
        usable &= ~same.any(2)
        chosen = np.zeros((n, width), bool)
        for k in range(width):
            shaded = (chosen & (between[:, k] > cosines[:, k, None])).any(1)
            chosen[:, k] = usable[:, k] & ~shaded & (chosen.sum(1) < degree // 2)
        rank = np.where(chosen, 0, np.where(usable, 1, 2))
        order = np.argsort(rank, axis=1, kind="stable")[:, :degree]
        picked = np.where(np.take_along_axis(rank, order, 1) < 2, np.take_along_axis(candidates, order, 1), -1)
        out = np.full((n, degree), -1, np.int32)
        out[:, : picked.shape[1]] = picked
        return out

    def beam(self, queries: np.ndarray, entry: np.ndarray, width: int, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest found for each query, nearest first, and their cosines; -1 and
        -2 where there are fewer. All queries take their steps together."""
        layer = self.layers[level]
        nodes = entry.astype(np.int64)
        fresh = self._first(nodes, nodes[:, :0])
        cosines = np.where(fresh, np.einsum("nkd,nd->nk", self.vectors[nodes], queries), -2)
        open_ = fresh.copy()
        nodes = np.where(fresh, nodes, -1)
        at_once = max(2, width // 16)
        active = np.arange(len(queries))
        while len(active):
            now = np.where(open_[active], cosines[active], -3)
            best = np.argsort(-now, axis=1, kind="stable")[:, :at_once]
            going = np.take_along_axis(now, best, 1) > -2
            some = going.any(1)
            active, best, going = active[some], best[some], going[some]
            if not len(active):
                break
            at = np.take_along_axis(nodes[active], best, 1)
            state = open_[active]
            np.put_along_axis(state, best, False, 1)
            around = np.where(going[:, :, None], layer[at], -1).reshape(len(active), -1).astype(np.int64)
            # A node that fell out of the beam is no match for the rest, so it can't return.
            fresh = self._first(around, nodes[active])
            new = np.where(fresh, np.einsum("nkd,nd->nk", self.vectors[around], queries[active]), -2)
            all_cosines = np.hstack([cosines[active], new])
            order = np.argsort(-all_cosines, axis=1, kind="stable")[:, :width]
            if order.shape[1] > nodes.shape[1]:
                more = ((0, 0), (0, order.shape[1] - nodes.shape[1]))
                nodes = np.pad(nodes, more, constant_values=-1)
                cosines = np.pad(cosines, more, constant_values=-2)
                open_ = np.pad(open_, more)
            size = order.shape[1]
            merged = np.hstack([nodes[active][:, : state.shape[1]], np.where(fresh, around, -1)])
            opened = np.hstack([state, fresh])
            for whole, part, blank in ((nodes, merged, -1), (cosines, all_cosines, -2), (open_, opened, False)):
                rows = np.full((len(active), whole.shape[1]), blank, whole.dtype)
                rows[:, :size] = np.take_along_axis(part, order, 1)
                whole[active] = rows
        order = np.argsort(-cosines, axis=1, kind="stable")
        return np.take_along_axis(nodes, order, 1), np.take_along_axis(cosines, order, 1)

    @staticmethod
    def _first(nodes: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Which entries are nodes that their row doesn't know yet, each once."""
        order = np.argsort(nodes, axis=1, kind="stable")
        ordered = np.take_along_axis(nodes, order, 1)
        again = np.zeros(nodes.shape, bool)
        np.put_along_axis(again, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
        fresh = (nodes >= 0) & ~again
        for column in known.T:
            fresh &= nodes != column[:, None]
        return fresh

    def near(self, queries: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links (query, vector) of cosine ``min_cosine`` or more, in parts, each once. Before the
        graph has groups, a vector with many gets only its nearest ones, enough to form them."""
        audited = np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)
        true = (queries[audited] @ self.exact.T >= min_cosine).sum()
        width = FIRST_BEAM
        while self.groups is not None:
            found = sum(len(q) for q, _ in self._within(queries[audited], width, min_cosine))
            if found >= RECALL * true:
                break
            if width >= WIDEST_BEAM:
                width, self.hidden = FIRST_BEAM, np.arange(len(self.exact))
                break
            width *= 2
        at_once = SIDE_BY_SIDE * FIRST_BEAM // width
        for i in range(0, len(queries), at_once):
            for q, v in self._within(queries[i : i + at_once], width, min_cosine):
                yield q + i, v

    def _within(self, queries: np.ndarray, width: int, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        short = queries.astype(np.float32)
        entry = np.zeros((len(queries), 1), np.int64)
        for level in range(len(self.layers) - 1, 0, -1):
            nodes, _ = self.beam(short, entry, 4, level)
            entry = np.where(nodes[:, :1] < 0, 0, nodes[:, :1])
        nodes, cosines = self.beam(short, entry, min(width, len(self.exact)), 0)
        q, col = np.nonzero(cosines >= min_cosine - 1e-5)
        v = nodes[q, col]
        if self.groups is None:
            exact = np.einsum("nd,nd->n", queries[q], self.exact[v]) >= min_cosine
            yield q[exact], v[exact]
            return
        for i in range(0, len(self.hidden), 10_000):
            part = self.hidden[i : i + 10_000]
            row, col = np.nonzero(short @ self.vectors[part].T >= min_cosine - 1e-5)
            q, v = np.append(q, row), np.append(v, part[col])
        # A beam may end within a large group of near-duplicates: compare the whole group.
        pairs = np.unique(np.stack([self.groups[v], q]), axis=1)
        for group, start, end in _runs(pairs[0]):
            members = self.by_group[slice(*np.searchsorted(self.sorted_groups, [group, group + 1]))]
            asking = pairs[1, start:end]
            for i in range(0, len(members), 10_000):
                part = members[i : i + 10_000]
                row, col = np.nonzero(queries[asking] @ self.exact[part].T >= min_cosine)
                yield asking[row], part[col]

    def set_groups(self, groups: np.ndarray) -> None:
        self.groups, self.by_group = groups, np.argsort(groups, kind="stable")
        self.sorted_groups = groups[self.by_group]


def _runs(values: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each value of a sorted array with the start and end of its run."""
    distinct, first = np.unique(values, return_index=True)
    return zip(distinct, first, [*first[1:], len(values)])


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1, by their greatest component first, so that none overflows."""
    v = vectors.astype(np.float64)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _united(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups, each named after its least member, with the linked ones made one."""
    while (groups[a] != groups[b]).any():
        low = np.minimum(groups[a], groups[b])
        np.minimum.at(groups, groups[a], low)
        np.minimum.at(groups, groups[b], low)
        while (groups != groups[groups]).any():
            groups = groups[groups]
    return groups


def _grapher(min_cosine: float):
    def build(key, part):
        import pandas as pd

        raw = np.stack(part["embedding"].to_numpy())
        exact = unit(raw)
        graph = Graph.build(exact)
        groups, reached = np.arange(len(exact)), np.zeros(len(exact), bool)
        for a, b in graph.near(exact, min_cosine):
            groups = _united(groups, a, b)
            reached[b] = True
        row = {
            "length": key[0], "shard": key[1], "ids": part["id"].to_numpy(np.int64).tobytes(),
            "copies": part["copies"].to_numpy(np.int64).tobytes(), "vectors": raw.astype(np.float64).tobytes(),
            "layers": [layer.tobytes() for layer in graph.layers], "groups": groups.astype(np.int64).tobytes(),
            "hidden": np.flatnonzero(~reached).tobytes(),
        }
        return pd.DataFrame([row])

    return build


def _searcher(min_cosine: float):
    def search(key, graphs, queries):
        import pandas as pd

        nothing = pd.DataFrame({c: pd.Series(dtype=object) for c in ("id", "links", "near")})
        if not len(graphs) or not len(queries):
            return nothing
        row = graphs.iloc[0]
        ids, copies, groups, hidden = (np.frombuffer(row[c], np.int64) for c in ("ids", "copies", "groups", "hidden"))
        exact = unit(np.frombuffer(row["vectors"], np.float64).reshape(len(ids), -1))
        layers = [np.frombuffer(x, np.int32).reshape(len(ids), -1) for x in row["layers"]]
        graph = Graph(exact, layers, groups, hidden)
        own = queries["id"].to_numpy(np.int64)
        out = []
        for q, v in graph.near(unit(np.stack(queries["embedding"].to_numpy())), min_cosine):
            other = own[q] != ids[v]
            q, v = q[other], v[other]
            if len(q):
                links = np.bincount(q, copies[v]).astype(np.int64)
                pairs = np.unique(np.stack([q, groups[v]]), axis=1)
                ends, first = np.unique(pairs[0], return_index=True)
                near = np.split(ids[pairs[1]], first[1:])
                out.append(pd.DataFrame({"id": own[ends], "links": links[ends], "near": near}))
        return pd.concat(out) if out else nothing

    return search
