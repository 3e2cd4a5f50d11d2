"""Approximate nearest neighbours with an inverted multi-index.

Each half of a vector is quantised by a codebook of its own, which gives as many cells as
there are pairs of centroids. A query visits cells in order of the summed distance of its halves
to the two centroids, taken from a heap, until the visited cells hold enough vectors;
those are reranked by exact distance.

Both codebooks are fitted on a bounded sample, which also tells how large a part of all vectors
a query must visit to find the wanted share of its true neighbours.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from wardline.llm.vectors import comparable, matrix
from wardline.operators.lineage import save

CENTROIDS = 64
ROWS, QUERIES = 16384, 2048  # most rows and queries that meet in one task
FOUND = "query_id long, vec_id long, score double"


class Codebooks(NamedTuple):
    first: np.ndarray
    second: np.ndarray
    share: float  # of all vectors that a query visits


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and ``b``."""
    return np.maximum(0, (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T)


def _centroids(points: np.ndarray, rounds: int = 15) -> np.ndarray:
    pick = np.random.default_rng(41)
    centres = points[pick.choice(len(points), min(CENTROIDS, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = _squares(points, centres).argmin(1)
        for k in range(len(centres)):
            if (nearest == k).any():
                centres[k] = points[nearest == k].mean(0)
    return centres


def _cells(vectors: np.ndarray, books: Codebooks) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of each vector's halves to the centroids of the two codebooks."""
    half = vectors.shape[1] // 2
    return _squares(vectors[:, :half], books.first), _squares(vectors[:, half:], books.second)


def _visit(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: float) -> list[tuple[int, int]]:
    """Cells in order of summed distance, until they hold ``wanted`` vectors."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells = [(first[rows[0]] + second[columns[0]], 0, 0)], []
    while heap and wanted > 0:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i]), int(columns[j])
        if counts[cell]:
            cells.append(cell)
            wanted -= counts[cell]
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return cells


def fit(vectors: DataFrame, k: int = 10, recall: float = 0.96, sample: int = 10_000) -> Codebooks | None:
    """Codebooks from the ``sample`` vectors with the smallest hashes of their ids; None without any."""
    points = matrix(vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()["vector"])
    if not len(points):
        return None
    half = points.shape[1] // 2
    books = Codebooks(_centroids(points[:, :half]), _centroids(points[:, half:]), 1.0)
    queries = points[:200]
    first, second = _cells(points, books)
    own = first.argmin(1), second.argmin(1)
    counts = np.zeros((len(books.first), len(books.second)), np.int64)
    np.add.at(counts, own, 1)
    far = _squares(queries, points)
    far[np.arange(len(queries)), np.arange(len(queries))] = np.inf
    needed = []
    for i, near in enumerate(np.argsort(far, 1)[:, :min(k, len(points) - 1)]):
        order = _visit(first[i], second[i], counts, len(points))
        before = dict(zip(order, np.cumsum([0, *(counts[c] for c in order)])))
        needed += [before[own[0][x], own[1][x]] for x in near]
    share = float(np.quantile(needed, recall)) / len(points) if needed else 1.0
    return books._replace(share=min(1.0, share + 1 / len(points)))


def _assign(books: Codebooks):
    def run(batches):
        for batch in batches:
            first, second = _cells(matrix(batch.column("vector")), books)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(first.argmin(1).astype(np.int32)), pa.array(second.argmin(1).astype(np.int32))],
                [*batch.schema.names, "first", "second"])
    return run


def _plan_visits(books: Codebooks, counts: np.ndarray, k: int):
    wanted = max(books.share * counts.sum(), 4 * k + 1)

    def run(batches):
        for batch in batches:
            first, second = _cells(matrix(batch.column("vector")), books)
            for i in range(batch.num_rows):
                cells: dict[int, list[int]] = {}
                for a, b in _visit(first[i], second[i], counts, wanted):
                    cells.setdefault(a, []).append(b)
                n = len(cells)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(cells), pa.int32()), pa.array(list(cells.values()), pa.list_(pa.int32())),
                     *[pa.array([batch.column(c)[i].as_py()] * n, batch.schema.field(c).type) for c in ("vec_id", "vector")]],
                    ["first", "seconds", "query_id", "vector"])
    return run


def _rerank(k: int):
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = {name: [np.zeros(0, kind)] for name, kind in (("query_id", np.int64), ("vec_id", np.int64), ("score", np.float64))}
        if rows.num_rows and queries.num_rows:
            points, ids, second = matrix(rows["vector"]), rows["vec_id"].to_numpy(), rows["second"].to_numpy()
            asked, wanted = matrix(queries["vector"]), queries["seconds"].to_pylist()
            names = queries["query_id"].to_numpy()
            for start in range(0, len(asked), 64):
                squares = _squares(asked[start:start + 64], points)
                for i, row in enumerate(squares, start):
                    open_ = np.flatnonzero(np.isin(second, wanted[i]) & (ids != names[i]))
                    if len(open_) > k:  # keep what rounding could still bring among the nearest
                        edge = np.partition(row[open_], k - 1)[k - 1]
                        open_ = open_[row[open_] <= edge + 1e-9 * (1 + (asked[i] ** 2).sum() + edge)]
                    score = np.sqrt(((points[open_] - asked[i]) ** 2).sum(1))
                    best = np.lexsort((ids[open_], score))[:k]
                    out["query_id"].append(np.full(len(best), names[i]))
                    out["vec_id"].append(ids[open_][best])
                    out["score"].append(score[best])
        return pa.table({name: np.concatenate(parts) for name, parts in out.items()})
    return run


def nearest(table: DataFrame, queries: Column, vector: str = "embedding", k: int = 10, recall: float = 0.96) -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``queries`` holds, by Euclidean distance.

    ``table`` needs ``vec_id`` and ``vector``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``, the distance; ties go to the smaller id. About ``recall`` of the true neighbours are
    found. Vectors null, zero or with null or non-finite components, and rows without id, are
    neither queries nor candidates; rows that share an id count as one. Only vectors of the table's
    commonest length take part.
    """
    rows = save(comparable(table, vector))
    books = fit(rows, k, recall)
    if books is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = save(rows.mapInArrow(_assign(books), "vec_id long, vector array<double>, first int, second int"))
    counts = np.zeros((len(books.first), len(books.second)), np.int64)
    for a, b, n in index.groupBy("first", "second").count().collect():  # at most CENTROIDS squared rows
        counts[a, b] = n
    visits = save(rows.where(queries).mapInArrow(
        _plan_visits(books, counts, k), "first int, seconds array<int>, query_id long, vector array<double>"))
    asked = {r["first"]: r["count"] for r in visits.groupBy("first").count().collect()}
    deal = lambda sizes, most: F.element_at(F.array(*[F.lit(max(1, -(-int(sizes[c]) // most))) for c in range(len(books.first))]), F.col("first") + 1)
    row_parts, query_parts = deal(counts.sum(1), ROWS), deal([asked.get(c, 0) for c in range(len(books.first))], QUERIES)
    index = (index.withColumn("row_part", F.pmod(F.xxhash64("vec_id"), row_parts))
             .withColumn("query_part", F.explode(F.sequence(F.lit(0), query_parts - 1))))
    visits = (visits.withColumn("query_part", F.pmod(F.xxhash64("query_id"), query_parts).cast("int"))
              .withColumn("row_part", F.explode(F.sequence(F.lit(0).cast("long"), row_parts.cast("long") - 1))))
    key = ["first", "row_part", "query_part"]
    found = index.groupBy(*key).cogroup(visits.groupBy(*key)).applyInArrow(_rerank(k), FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding under ``root``."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
