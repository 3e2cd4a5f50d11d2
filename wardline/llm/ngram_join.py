"""N-gram Jaccard join: link documents that share most of their word shingles.

Documents with equal shingle sets are one class. Classes that share one of their smallest
shingle fingerprints meet in a cell; two sets at the threshold share one but for a chance of
(1 - threshold) ** SKETCH. Crowded cells, of phrases that many texts have, are left to classes with
few other cells; the rest meet elsewhere, but for a chance of (1 - threshold) ** ENOUGH. Within a cell, a signature tree holds the classes: each node has the
OR of its members' token bitmaps and their range of sizes. Walking the tree against itself drops
every pair of nodes whose members cannot overlap enough, and nodes that are linked already.
Classes that the walk leaves with a partner meet again in the same cell with their whole texts,
where pairs are decided on whole sets. Only links that join two groups leave a cell, so its
output grows with its classes, not with their pairs.

Cells of many classes, such as families of near copies, first compare each class with the
cell's best-connected one, so that most of a family is one group before its tree is walked; very
large ones are cut into blocks that meet two by two.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wardline.llm import words as W
from wardline.operators.components import components
from wardline.operators.lineage import save
from wardline.operators.prefilter import may_match

SKETCH, ENOUGH = 16, 12
BITS, SIGNED = 2048, 128  # bits of a signature, and the smallest shingle fingerprints that set them
LEAF = 16  # classes in a tree's leaf
FAMILY = 8  # classes in a cell from which on its first one is compared with all others
BLOCK, HELD = 2048, 2_000_000  # classes of a block, and shingles of all their sets
CELL = ["cell", "block_a", "block_b"]
PLACE = [*CELL, "salt", "label", "cells"]
COMPARED = 512  # documents that one task run compares with a copy of the same one


def _shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle fingerprints of each text; of a shorter text, the one of all its words."""
    for row, end, data, offsets in W.slices(texts):
        found = W.find_words(data, offsets)
        hashes = W.word_hashes(found, lower=True)
        windows = W.window_hashes(hashes, size)
        for i in range(end - row):
            a, b = found.first[i], found.first[i + 1]
            if b - a >= size:
                yield np.unique(windows[a:b - size + 1])
            else:
                yield W.window_hashes(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def _bitmap(shingles: np.ndarray) -> bytes:
    bits = np.zeros(BITS, bool)
    bits[(shingles[:SIGNED] & np.uint64(0xFFFFF)).astype(np.int64) % BITS] = True
    return np.packbits(bits).tobytes()


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sets, sketches, bitmaps = [], [], [], []
            for own in _shingles(batch.column("text"), size):
                counts.append(len(own))
                sets.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                sketches.append(own[:SKETCH].view(np.int64))
                bitmaps.append(_bitmap(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(bitmaps, pa.binary())],
                ["doc_id", "n_shingles", "shingles", "sketch", "bitmap"])
    return run


def _fewest() -> np.ndarray:
    """For each hundredth of a set that another one holds, how many of the set's ``SIGNED`` smallest
    fingerprints the other has at least, but for a chance of 1e-9."""
    out = np.zeros(101)
    for part in range(101):
        chance, share = 0.0, part / 100
        for n in range(SIGNED + 1):
            chance += math.comb(SIGNED, n) * share**n * (1 - share) ** (SIGNED - n)
            if chance >= 1e-9:
                out[part] = n
                break
    return out


_FEWEST = _fewest()


class _Level:
    """Nodes of one level of a signature tree; node ``i`` has the nodes from ``LEAF * i`` below it.

    ``least`` and ``most`` bound the members' sizes, ``spare`` their signed shingles beyond the bits set;
    ``labels`` has the component that all members are in, or -1."""

    def __init__(self, bitmaps: np.ndarray, least: np.ndarray, most: np.ndarray, spare: np.ndarray, labels: np.ndarray):
        self.bitmaps, self.least, self.most, self.spare, self.labels = bitmaps, least, most, spare, labels

    def parent(self) -> _Level:
        cuts = np.arange(0, len(self.least), LEAF)
        first, last = np.minimum.reduceat(self.labels, cuts), np.maximum.reduceat(self.labels, cuts)
        same = np.where(first == last, first, -1)
        return _Level(np.bitwise_or.reduceat(self.bitmaps, cuts), np.minimum.reduceat(self.least, cuts),
                      np.maximum.reduceat(self.most, cuts), np.maximum.reduceat(self.spare, cuts), same)

    def may_link(self, a: np.ndarray, b: np.ndarray, share: float) -> np.ndarray:
        """Whether members of nodes ``a`` and ``b`` could overlap enough and are not linked yet."""
        overlap = np.bitwise_count(self.bitmaps[a] & self.bitmaps[b]).sum(1) + np.minimum(self.spare[a], self.spare[b])
        needed = share / (1 + share) * (self.least[a] + self.least[b])
        largest = np.maximum(self.most[a], self.most[b])
        held = _FEWEST[np.minimum(100, 100 * needed / np.maximum(largest, 1)).astype(np.int64)]
        needed = np.where(largest > SIGNED, np.minimum(needed, held), needed)
        sizes = (self.most[a] >= share * self.least[b] - 1e-9) & (self.most[b] >= share * self.least[a] - 1e-9)
        return sizes & (overlap >= needed - 1e-9) & ((self.labels[a] != self.labels[b]) | (self.labels[a] < 0))


def tree_pairs(sizes: np.ndarray, bitmaps: np.ndarray, labels: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of members that a signature tree over them cannot rule out.

    ``labels`` are the components known so far; members of one are not paired."""
    order = np.lexsort((labels, sizes))
    # A bit may stand for several shingles: those beyond the bits set may overlap unseen.
    spare = np.minimum(sizes, SIGNED) - np.bitwise_count(bitmaps).sum(1)
    levels = [_Level(bitmaps[order], sizes[order], sizes[order], spare[order], labels[order])]
    while len(levels[-1].least) > 1:
        levels.append(levels[-1].parent())
    a = b = np.zeros(1, np.int64)
    steps = np.arange(LEAF)
    for level in levels[-2::-1]:
        n, kept = len(level.least), [(a[:0], b[:0])]
        for i in range(0, len(a), 256):
            left = (a[i:i + 256, None, None] * LEAF + steps[:, None] + 0 * steps).ravel()
            right = (b[i:i + 256, None, None] * LEAF + 0 * steps[:, None] + steps).ravel()
            real = (left < n) & (right < n) & ((left < right) if level is levels[0] else (left <= right))
            left, right = left[real], right[real]
            keep = level.may_link(left, right, share)
            kept.append((left[keep], right[keep]))
        a, b = (np.concatenate(x) for x in zip(*kept))
    return (order[a], order[b]) if len(levels) > 1 else (a[:0], b[:0])


def _whole_cells(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole cells from rows sorted by ``key``, with the row at which each cell starts."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
        starts = _starts(table, key)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]), starts[:-1]
        rest = table.slice(starts[-1]) if len(starts) else None
    if rest is not None and rest.num_rows:
        yield rest, np.zeros(1, np.int64)


def _starts(table: pa.Table, key: list[str]) -> np.ndarray:
    if not table.num_rows:
        return np.zeros(0, np.int64)
    new = np.ones(table.num_rows, bool)
    columns = [table[c].to_numpy() for c in key]
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _first_shared(sketches: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest entry that rows ``a`` and ``b`` of ``sketches`` have in common; 0 fills short rows."""
    out = np.zeros(len(a), np.int64)
    for i in range(0, len(a), 65536):
        left, right = sketches[a[i:i + 65536]], sketches[b[i:i + 65536]]
        shared = (left[:, :, None] == right[:, None, :]).any(2) & (left != 0)
        out[i:i + 65536] = np.where(shared, left, np.iinfo(np.int64).max).min(1)
    return out


def _cell_pairs(cell: pa.Table, sizes: np.ndarray, bitmaps: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a cell's rows that its tree leaves and that no other cell or block lists."""
    labels, salt = cell["label"].to_numpy(), cell["salt"].to_numpy()
    if len(labels) < 2 or labels.min() == labels.max():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = tree_pairs(sizes, bitmaps, labels, share)
    lists = cell["cells"].combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    sketches = np.zeros((len(labels), lengths.max()), np.int64)
    sketches[np.arange(lengths.max()) < lengths[:, None]] = lists.flatten().to_numpy()
    own = _first_shared(sketches, a, b) == cell["cell"][0].as_py()
    if cell["block_a"][0] != cell["block_b"][0]:
        own &= salt[a] != salt[b]
    return a[own], b[own]


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for table, starts in _whole_cells(batches, CELL):
        for start, end in zip(starts, [*starts[1:], table.num_rows]):
            yield table.slice(start, end - start)


def _partnered(share: float):
    """Rows of each cell that have a possible partner in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            bitmaps = np.frombuffer(b"".join(cell["bitmap"].to_pylist()), np.uint64).reshape(-1, BITS // 64)
            a, b = _cell_pairs(cell, cell["n_shingles"].to_numpy(), bitmaps, share)
            if len(a):
                yield from cell.select([*PLACE, "doc_id"]).take(np.union1d(a, b)).combine_chunks().to_batches()
    return run


def _joining(sets: list[np.ndarray], labels: np.ndarray, a: np.ndarray, b: np.ndarray, share: float) -> list[tuple[int, int]]:
    """Those of the pairs ``a``, ``b`` of ``sets`` that overlap enough and join two groups not joined before."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, items = np.unique(np.concatenate(sets), return_inverse=True)
    held, group, out = np.zeros(len(values), bool), np.unique(labels, return_inverse=True)[1], []
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    cuts = np.flatnonzero(np.diff(a, prepend=-1))
    for i, others in zip(a[cuts], np.split(b, cuts[1:])):
        others = others[group[others] != group[i]]
        mine = items[starts[i]:starts[i] + sizes[i]]
        held[mine] = True
        for part in np.split(others, range(256, len(others), 256)):
            part = part[group[part] != group[i]]
            if not len(part):
                continue
            first = np.cumsum(sizes[part]) - sizes[part]
            every = np.arange(sizes[part].sum()) + np.repeat(starts[part] - first, sizes[part])
            both = np.add.reduceat(held[items[every]], first, dtype=np.int64)
            linked = part[100 * both >= round(100 * share) * (sizes[i] + sizes[part] - both)]
            groups, one = np.unique(group[linked], return_index=True)
            out += [(i, j) for j in linked[one]]
            group[np.isin(group, groups)] = group[i]
        held[mine] = False
    return out


def _links(size: int, share: float):
    """Links between the texts of each cell, as many as it takes to join its groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            sets = list(_shingles(cell["text"], size))
            bitmaps = np.frombuffer(b"".join(map(_bitmap, sets)), np.uint64).reshape(-1, BITS // 64)
            a, b = _cell_pairs(cell, np.array([len(s) for s in sets]), bitmaps, share)
            if len(a):
                found = np.array(_joining(sets, cell["label"].to_numpy(), a, b, share), np.int64).reshape(-1, 2)
                ids = cell["doc_id"].to_numpy()[found]
                yield pa.RecordBatch.from_arrays([pa.array(ids[:, 0]), pa.array(ids[:, 1])], ["a", "b"])
    return run


def _compare(size: int, share: float):
    """Rows come sorted by ``a`` and ``part``, the text of ``a`` itself first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hundredths, key, own = round(100 * share), None, []
        for batch in batches:
            keys = list(zip(batch.column("a").to_pylist(), batch.column("part").to_pylist()))
            ids, linked = batch.column("doc_id").to_pylist(), []
            for i, shingles in enumerate(_shingles(batch.column("text"), size)):
                if keys[i] != key:
                    key, own = keys[i], []
                if ids[i] == key[0]:
                    own.append(shingles)
                    continue
                for other in own:
                    both = len(np.intersect1d(other, shingles, assume_unique=True))
                    if both and 100 * both >= hundredths * (len(other) + len(shingles) - both):
                        linked.append((key[0], ids[i]))
                        break
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in linked], pa.int64()) for k in (0, 1)], ["a", "b"])
    return run


def _verify(docs: DataFrame, pairs: DataFrame, size: int, share: float) -> DataFrame:
    """The ``pairs`` of documents whose whole shingle sets overlap enough."""
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARED).alias("parts"))
    pairs = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), "parts").alias("part"))
    both = pairs.select("a", "part", F.col("b").alias("doc_id")).union(
        pairs.select("a", "part", F.col("a").alias("doc_id")).distinct())
    tasks = both.groupBy("doc_id").agg(F.collect_list(F.struct("a", "part")).alias("tasks"))
    texts = may_match(docs, "doc_id", both).join(tasks, "doc_id").select("doc_id", "text", F.inline("tasks"))
    return (texts.repartition("a", "part").sortWithinPartitions("a", "part", F.col("doc_id") != F.col("a"))
            .mapInArrow(_compare(size, share), "a long, b long"))


def _likely(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs whose sketches have much in common; others are left to the trees."""
    sketch = lambda side: classes.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}"))
    both = pairs.join(sketch("a"), "a").join(sketch("b"), "b")
    return both.where(F.size(F.array_intersect("sketch_a", "sketch_b")) * 2 >= F.size("sketch_a")).select("a", "b").distinct()


def _cells_of(classes: DataFrame) -> DataFrame:
    """The cells in which each class meets others, with the number of their classes and of all shingles of these."""
    counts = F.count("*").alias("classes"), F.sum("n_shingles").alias("held")
    cells = classes.select(F.explode("sketch").alias("cell"), "doc_id", "n_shingles", F.size("sketch").alias("entries"))
    cells = save(cells.join(cells.groupBy("cell").agg(*counts).where("classes > 1"), "cell"))
    crowded = cells.where(F.col("classes") > BLOCK)
    elsewhere = crowded.groupBy("doc_id").agg((F.min("entries") - F.count("*")).alias("others")).where(F.col("others") >= ENOUGH)
    crowded = crowded.drop("classes", "held").join(elsewhere, "doc_id", "left_anti")
    crowded = crowded.join(crowded.groupBy("cell").agg(*counts), "cell")
    columns = ["cell", "doc_id", "classes", "held"]
    return save(cells.where(F.col("classes") <= BLOCK).select(columns).union(crowded.select(columns)))


def near_documents(docs: DataFrame, size: int = 5, share: float = 0.75) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``share`` of their shingles.

    ``docs`` needs ``doc_id`` and ``text``. A shingle is ``size`` consecutive words, with A-Z in small
    letters; a text with fewer words has one, the whole of it. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``, the smallest id reachable by links.

    A null text or one without words has no shingles and no links. Rows without id stay alone,
    with a null component. Rows that share an id are linked with all that any of them is linked with.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = save(docs.mapInArrow(_sketches(size), "doc_id long, n_shingles long, shingles binary, sketch array<long>, bitmap binary"))
    known = sketches.where("doc_id is not null and n_shingles > 0")
    classes = save(known.groupBy("shingles", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"), F.first("bitmap").alias("bitmap")))
    cells = _cells_of(classes)
    # The text that a family's copies were made from shares most with them, so it stands for the family.
    known_by = cells.groupBy("doc_id").agg(F.sum("classes").alias("known_by"))
    first = save(cells.where(F.col("classes") > FAMILY).join(known_by, "doc_id")
                 .groupBy("cell").agg(F.max(F.struct("known_by", "doc_id")).alias("first")).select("cell", "first.doc_id"))

    stars = cells.join(first.withColumnRenamed("doc_id", "a"), "cell").select("a", F.col("doc_id").alias("b")).where("a <> b")
    stars = save(_likely(stars.distinct(), classes))
    links = save(_verify(docs, stars, size, share)) if not stars.isEmpty() else stars.select("a", "b")
    labels = components(links) if not links.isEmpty() else None

    own = cells.groupBy("doc_id").agg(F.collect_set("cell").alias("cells"))
    members = cells.join(classes.select("doc_id", "n_shingles", "bitmap").join(own, "doc_id"), "doc_id")
    if labels is not None:
        members = members.join(labels.select(F.col("id").alias("doc_id"), F.col("component_id").alias("label")), "doc_id", "left")
    else:
        members = members.withColumn("label", F.lit(None).cast("long"))
    members = members.withColumn("label", F.abs(F.xxhash64(F.coalesce("label", "doc_id"))))
    blocks = F.ceil(F.greatest(F.col("classes") / BLOCK, F.col("held") / HELD)).cast("int")
    members = (members.withColumn("salt", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("cell", F.least("salt", "other").alias("block_a"), F.greatest("salt", "other").alias("block_b"),
                       "salt", "label", "cells", "doc_id", "n_shingles", "bitmap"))
    place = "cell long, block_a int, block_b int, salt int, label long, cells array<long>, doc_id long"
    left = save(members.repartition(*CELL).sortWithinPartitions(*CELL).mapInArrow(_partnered(share), place))
    places = left.groupBy("doc_id").agg(F.collect_list(F.struct(*PLACE)).alias("places"))
    texts = may_match(docs, "doc_id", left).join(places, "doc_id").select("doc_id", "text", F.inline("places"))
    links = links.union(save(texts.repartition(*CELL).sortWithinPartitions(*CELL).mapInArrow(_links(size, share), "a long, b long")))
    copies = known.join(classes.select("shingles", "n_shingles", F.col("doc_id").alias("a")), ["shingles", "n_shingles"])
    groups = components(links.union(copies.select("a", F.col("doc_id").alias("b"))))
    return (sketches.select("doc_id", "n_shingles").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near duplicates among the documents under ``root``."""
    return near_documents(spark.read.parquet(f"{root}/documents.parquet"))
