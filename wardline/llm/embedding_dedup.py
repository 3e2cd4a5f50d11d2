"""Near duplicates among vectors, by counting collisions of one-dimensional projections.

Vectors are projected on many random lines. On each line, every vector opens a window around
itself; the more windows of one vector hold the other, the closer the two are likely to be.
Pairs that meet often enough are verified by their exact cosine. How often is enough follows
from how likely a pair at the threshold is to share a window.

Sorting by the sides of a few random planes first deals each label's vectors to small cells,
several times over, so that a close pair almost surely shares one; windows are counted within
cells only. Cells with very many vectors are cut into blocks that meet two by two.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wardline.operators.components import components
from wardline.llm.vectors import comparable, matrix
from wardline.operators.lineage import save

LINES = 32
CELL = 512  # vectors wanted in a cell
BLOCK = 1024
MISS = 1e-3  # chance of missing a pair at the threshold, once by cells and once by windows


def _plan(threshold: float, largest: int) -> tuple[int, int]:
    """Planes per cell and number of dealings for labels of up to ``largest`` vectors."""
    planes = max(0, math.ceil(math.log2(max(largest, 1) / CELL)))
    same = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, 1 if planes == 0 else math.ceil(math.log(MISS) / math.log(1 - same))


def _windows(threshold: float) -> tuple[float, int]:
    """Half a window's width, and the shared windows that a pair at the threshold has at least."""
    spread = math.sqrt(2 - 2 * threshold)  # of the difference of such a pair's projections
    half = 1.25 * spread
    hit = math.erf(1.25 / math.sqrt(2))
    fewer, least = 0.0, 0
    while fewer + (term := math.comb(LINES, least) * hit**least * (1 - hit) ** (LINES - least)) < MISS:
        fewer, least = fewer + term, least + 1
    return half, least


def _by_length(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    sizes = np.diff(batch.column("vector").offsets.to_numpy())
    return [batch.filter(pa.array(sizes == size)) for size in np.unique(sizes)]


def _codes(planes: int, dealings: int):
    def run(batches):
        for batch in (part for whole in batches for part in _by_length(whole)):
            vectors = matrix(batch.column("vector"))
            sides = np.random.default_rng(31).standard_normal((vectors.shape[1], max(1, planes * dealings)))
            bits = (vectors @ sides > 0)[:, :planes * dealings].reshape(len(vectors), dealings, planes)
            codes = (bits << np.arange(planes)).sum(2)
            lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, dealings, dtype=np.int32), codes.ravel().astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "codes"])
    return run


def _collisions(left: np.ndarray, right: np.ndarray, half: float) -> np.ndarray:
    """How many lines bring each vector of ``right`` into the window of each one of ``left``."""
    counts = np.zeros((len(left), len(right)), np.uint8)
    for line in np.random.default_rng(32).standard_normal((LINES, left.shape[1])):
        centres, places = left @ line, right @ line
        order = np.argsort(places)
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        first = np.searchsorted(places[order], centres - half).astype(np.int32)
        end = np.searchsorted(places[order], centres + half, "right").astype(np.int32)
        counts += (rank >= first[:, None]) & (rank < end[:, None])
    return counts


def _local_components(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each vector reaches within a symmetric table of links."""
    own = ids.copy()
    while True:
        near = np.where(linked, own, np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max)
        least = np.minimum(own, near)
        if (least == own).all():
            return own
        own = least


def _links(threshold: float):
    half, enough = _windows(threshold)

    def run(table: pa.Table) -> pa.Table:
        ids, salt = table["vec_id"].to_numpy(), table["salt"].to_numpy()
        vectors = matrix(table["vector"])
        vectors /= np.sqrt((vectors**2).sum(1))[:, None]
        codes = matrix(table["codes"])[:, :table["dealing"][0].as_py()]
        a, b = table["block_a"][0].as_py(), table["block_b"][0].as_py()
        left, right = np.flatnonzero(salt == a), np.flatnonzero(salt == b)
        linked = np.zeros((len(ids), len(ids)), bool)
        if len(left) and len(right):
            near = _collisions(vectors[left], vectors[right], half) >= enough
            for i in np.flatnonzero(near.any(1)):  # exact cosines of the pairs that met often enough
                met = np.flatnonzero(near[i])
                near[i, met] = vectors[right[met]] @ vectors[left[i]] >= threshold
            linked[np.ix_(left, right)] = near
            linked |= linked.T  # a window holds the other's centre both ways
            np.fill_diagonal(linked, False)
        reached = _local_components(linked, ids)
        for earlier in codes.T:  # a pair counts where it meets first
            linked &= earlier[:, None] != earlier
        counts = linked.sum(1)
        some = (counts > 0) | (reached != ids)
        return pa.table({"vec_id": ids[some], "n_links": counts[some], "other": reached[some]})
    return run


def near_vectors(table: DataFrame, vector: str = "embedding", threshold: float = 0.93) -> DataFrame:
    """Links between vectors of equal ``label`` and length whose cosine is at least ``threshold``.

    ``table`` needs ``vec_id``, ``label`` and ``vector``. Returns one row per input row: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id reachable by
    links, itself included) and ``kept``, true for that smallest one. Every link has the cosine
    asked for; a pair right at the threshold is missed about twice in a thousand, closer pairs far
    more rarely.

    Vectors without label, and those null, zero or with null or non-finite components, link with
    nothing. A row without id has no links, no component and is kept. Rows that share an id
    count as one vector, the smallest of them, and get the same result.
    """
    rows = comparable(table.where("label is not null"), vector, "label", any_length=True)
    rows = save(rows.withColumn("label", F.concat_ws(" ", F.size("vector"), F.col("label").cast("string"))))
    largest = rows.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    planes, dealings = _plan(threshold, largest)
    rows = save(rows.mapInArrow(
        _codes(planes, dealings), "vec_id long, label string, vector array<double>, codes array<int>"))
    cell = ["label", "dealing", "code"]
    cells = rows.select("*", F.posexplode("codes").alias("dealing", "code"))
    large = save(cells.groupBy(*cell).count().where(F.col("count") > 2 * BLOCK)
                 .select(*cell, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    cells = cells.join(large, cell, "left").fillna(1, "blocks")
    cells = cells.withColumn("salt", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.withColumn("block_a", F.least("salt", "other")).withColumn("block_b", F.greatest("salt", "other"))
    found = save(cells.groupBy(*cell, "block_a", "block_b").applyInArrow(
        _links(threshold), "vec_id long, n_links long, other long"))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
    return (table.select(F.col("vec_id").cast("long").alias("vec_id"))
            .join(counts, "vec_id", "left").join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups among the embeddings under ``root``."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
