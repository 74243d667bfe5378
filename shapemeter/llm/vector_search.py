"""Nearest neighbours by cosine with an inverted multi-index.

Unit vectors are cut into two halves, and each half is assigned to one of K
centroids of its own, which gives K x K cells from two small codebooks. A
query visits cells in order of their summed distance to both of its halves
until they hold enough vectors, and only these are compared exactly.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapemeter.session import write_table

CENTROIDS = 16  # for each half
SAMPLE_VECTORS = 20_000  # to fit the centroids on; every vector is indexed
# Of all vectors, the share that a query's cells hold at least. Vectors without
# clear clusters need as much for a recall above 0.9; clustered ones need less.
SHARE = 0.6
CHUNK = 4000  # vectors of a cell that one task compares


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(1)


def fit_centroids(sample: np.ndarray, count: int = CENTROIDS, rounds: int = 15) -> list[np.ndarray]:
    """k-means centroids of both halves of the sample's unit vectors."""
    rng, unit, books = np.random.default_rng(0), _unit(sample), []
    for half in np.array_split(unit, 2, axis=1):
        centroids = half[rng.choice(len(half), min(count, len(half)), replace=False)]
        for _ in range(rounds):
            nearest = _distances(half, centroids).argmin(1)
            for c in range(len(centroids)):
                if (nearest == c).any():
                    centroids[c] = half[nearest == c].mean(0)
        books.append(centroids)
    return books


def visit_order(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells by summed distance until they hold ``enough`` vectors; empty cells are passed over."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, visited, held = [(first[rows[0]] + second[columns[0]], 0, 0)], {(0, 0)}, [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]) * len(columns) + int(columns[j])
        if sizes[cell]:
            visited.append(cell)
            held += int(sizes[cell])
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(rows) and b < len(columns) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (first[rows[a]] + second[columns[b]], a, b))
    return visited


def _matrix(column) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, share: float = SHARE,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest found of every query among all vectors but its own id, by cosine.

    Both tables have an id and a vector. Null and zero vectors and those with
    null or non-finite components take no part, nor do vectors whose length
    differs from the most common one. Ties go to the smaller id. If there are
    at most ``k`` candidates, all are returned. Repeated rows count once. The
    visited cells hold at least ``share`` of all vectors, so recall does not
    fall as the table grows.

    Columns: query_id, rank (from 1), vec_id, score.
    """
    spark = vectors.sparkSession

    def usable(table):
        vector = table[vector_column].cast("array<double>")
        return (table.select(table[id_column].cast("long").alias("vec_id"), vector.alias("vector"))
                .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0)
                       & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                                  & (F.abs(x) < float("inf")))
                       & F.exists("vector", lambda x: x != 0)).distinct())

    def nothing():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    entries = usable(vectors)
    width = entries.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return nothing()
    entries = entries.where(F.size("vector") == width["n"])
    sample = entries.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).select("vector").toPandas()
    books = fit_centroids(np.array(sample["vector"].tolist(), dtype=np.float64))
    cells = len(books[0]) * len(books[1])

    def halves(batch):
        parts = np.array_split(_unit(_matrix(batch.column("vector"))), 2, axis=1)
        return [_distances(p, b) for p, b in zip(parts, books)]

    def assign(batches):
        for batch in batches:
            if len(batch):
                first, second = halves(batch)
                cell = first.argmin(1) * len(books[1]) + second.argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())],
                                                 names=["vec_id", "vector", "cell"])

    index = write_table(entries.mapInArrow(assign, "vec_id long, vector array<double>, cell int"),
                        "vector-index")
    sizes = np.zeros(cells, np.int64)
    for row in index.groupBy("cell").count().collect():  # at most one row per cell
        sizes[row["cell"]] = row["count"]
    enough = max(k + 1, int(np.ceil(share * sizes.sum())))

    def visit(batches):
        for batch in batches:
            if len(batch):
                visits = [visit_order(a, b, sizes, enough) for a, b in zip(*halves(batch))]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(visits, pa.list_(pa.int32()))],
                    names=["vec_id", "vector", "cells"])

    # A cell's vectors are dealt to chunks; its queries go to each of them.
    chunks = F.array(*[F.lit(int(-(-n // CHUNK))) for n in sizes])
    asked = (usable(queries).where(F.size("vector") == width["n"])
             .mapInArrow(visit, "vec_id long, vector array<double>, cells array<int>")
             .select("vec_id", "vector", F.explode("cells").alias("cell"))
             .withColumn("chunk", F.explode(F.sequence(F.lit(0), chunks[F.col("cell")] - 1))))
    held = index.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), chunks[F.col("cell")]).cast("int"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            right = right.sort_values("vec_id")
            ids, unit = right["vec_id"].to_numpy(), _unit(np.array(right["vector"].tolist()))
            for start in range(0, len(left), 500):
                part = left.iloc[start:start + 500]
                own = part["vec_id"].to_numpy()
                queries = _unit(np.array(part["vector"].tolist()))
                scores = queries @ unit.T
                scores[own[:, None] == ids] = -np.inf
                # A matrix product rounds equal vectors differently by their place, so near
                # ties stay in and all finalists are scored one by one.
                last = -np.sort(-scores, axis=1)[:, min(k, len(ids)) - 1]
                row, column = np.nonzero((scores >= last[:, None] - 1e-12) & (scores > -np.inf))
                exact = np.array([math.fsum(products) for products in queries[row] * unit[column]])
                best = np.lexsort((ids[column], -exact, row))
                row, column, exact = row[best], column[best], exact[best]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                found.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[column],
                                           "score": exact})[place < k])
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (asked.groupBy("cell", "chunk").cogroup(held.groupBy("cell", "chunk"))
             .applyInPandas(compare, "query_id long, vec_id long, score double"))
    best = F.slice(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("order"), "vec_id", "score"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "found"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "found.vec_id", "found.score"))
