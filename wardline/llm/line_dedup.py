"""Line dedup: drop lines that equal an earlier one or differ from it by few edits.

Two lines are near if at most a tenth of the shorter one's characters are edited, one at least and
``MOST_EDITS`` at most. A line is cut into one segment more than edits are allowed. Half of them are
counted from its start and half from its end, and in one of the halves a near line has fewer edits than the half has
segments. So it holds one of these unchanged, shifted by no more places than there are segments
before it. Segments and the places where they may stand are the lines' keys, whose width goes by size class.

Lines with a common key are compared by size and by how often they use sixteen common characters; the few
pairs that remain are verified by a banded bit-parallel edit distance. Families of near lines are large, so
a line first meets the earliest line of each of its keys, and only if it isn't near the first of these, all others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wardline.llm import words as W
from wardline.operators.lineage import free_shuffles, save
from wardline.operators.prefilter import may_match

MOST_EDITS = 4


def allowed(size: int) -> int:
    """Edits between near lines of which the shorter has ``size`` characters."""
    return min(max(1, size // 10), MOST_EDITS)


BLANK = "".join(map(chr, range(33))) + "\xa0"
COUNTED = (" eaionrt", "slcdumhg")


def _hash(text: str) -> int:
    """A signed 64-bit fingerprint."""
    return (xxhash.xxh3_64_intdigest(text) ^ 1 << 63) - (1 << 63)


def _uses(line: str, counted: str) -> int:
    """How often a line uses each of eight characters, modulo 256, in the bytes of a number."""
    return int.from_bytes([line.count(c) & 255 for c in counted], signed=True)


_USES = [np.array([_uses(chr(code), counted) for code in range(256)]) for counted in COUNTED]


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _batch(names: tuple[str, ...], columns: Iterable) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.bool_() if n == "own" else pa.int64()) for n, c in zip(names, columns)], names)


class _Lines(NamedTuple):
    """Lines of consecutive texts; line ``i`` is ``codes[starts[i]:starts[i] + sizes[i]]`` and the ``number[i]``-th of its text."""

    lines: list[str]
    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    text: np.ndarray
    number: np.ndarray


def _lines(texts: pa.Array) -> _Lines:
    filled = [(i, text) for i, text in enumerate(texts.to_pylist()) if text]
    whole = "".join([text + "\n" for _, text in filled])
    codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
    ends = np.flatnonzero(codes == 10)
    starts = np.concatenate([[0], ends + 1])
    first = np.searchsorted(starts, np.cumsum([0, *[len(text) + 1 for _, text in filled]]))
    counts = np.diff(first)
    return _Lines(whole.split("\n")[:-1], codes, starts[:-1], ends - starts[:-1],
                  np.repeat(np.array([i for i, _ in filled], np.int64), counts), np.arange(len(ends)) - np.repeat(first[:-1], counts))


def _all_uses(found: _Lines) -> list[np.ndarray]:
    """``_uses`` of each line for both sets of characters."""
    if not len(found.starts):
        return [found.starts, found.starts]
    cuts = np.union1d(found.starts, np.arange(0, len(found.codes), 255))  # in a part this short no count runs over its byte
    parts, codes = np.searchsorted(cuts, found.starts), np.minimum(found.codes, 255).astype(np.uint8)
    return [np.add.reduceat(np.add.reduceat(uses[codes], cuts).view(np.uint8).reshape(-1, 8), parts, dtype=np.uint8).view(np.int64).ravel()
            for uses in _USES]


def _places(shortest: int):
    """Each line of a document with its place, its size and the characters that it uses."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, 64):
            found = _lines(batch.column("text"))
            long = np.flatnonzero(found.sizes >= shortest)
            columns = batch.column("doc_id").to_numpy()[found.text], found.number, found.sizes, *_all_uses(found)
            yield _batch(("line", "doc_id", "number", "size", "uses0", "uses1"),
                         ([_hash(found.lines[i]) for i in long.tolist()], *[c[long] for c in columns]))
    return run


class SizeClass:
    """Sizes from ``low`` to below ``high``, and where lines of these sizes may hold a segment of each other."""

    def __init__(self, low: int):
        edits = self.edits = allowed(low)
        self.low, self.high = low, low + 1
        while self.high < max(low + 1, low * 3 // 2) and allowed(self.high) == edits:
            self.high += 1
        self.width = low // (edits + 1)
        #: Distance from the start or the end, a number for the segment, and whether it stands there itself.
        self.places = []
        for from_end, segments in enumerate(((edits + 2) // 2, (edits + 1) // 2)):
            for part in range(segments):
                self.places += [(part * self.width + shift, from_end, _hash(f"{low} {from_end} {part}"), shift == 0)
                                for shift in range(-part, part + 1) if part * self.width + shift >= 0]

    def keys(self, sums: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A row of keys for each line of this class or a slightly longer one; ``own`` unless only another line's segment may stand there."""
        offset, from_end, part, own = map(np.array, zip(*self.places))
        segments = starts[:, None] + np.where(from_end, sizes[:, None] - offset - self.width, offset)
        return W.span_hash(sums, segments, segments + self.width).view(np.int64) ^ part, (sizes < self.high)[:, None] & own


@cache
def _size_class(low: int) -> SizeClass:
    return SizeClass(low)


def _classes(longest: int) -> Iterator[SizeClass]:
    """The classes of lines of up to ``longest`` characters."""
    low = 1
    while low <= longest:
        yield _size_class(low)
        low = _size_class(low).high


def _keys(shortest: int, most: int = 1 << 18):
    """Keys of the distinct lines of a task; after ``most`` lines, some may come again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in _slices(batches, 64):
            found = _lines(batch.column("text"))
            new = {_hash(found.lines[i]): i for i in np.flatnonzero(found.sizes >= shortest).tolist()}
            for line in seen.intersection(new):
                del new[line]
            if len(seen) > most:
                seen.clear()
            seen.update(new)
            lines, at = (np.fromiter(x, np.int64, len(new)) for x in (new.keys(), new.values()))
            starts, sizes, sums = found.starts[at], found.sizes[at], W.running_hash(found.codes)
            rows = []
            for sized in _classes(sizes.max(initial=0)):
                fit = np.flatnonzero((sizes >= sized.low) & (sizes < sized.high + sized.edits))
                if len(fit):
                    key, own = sized.keys(sums, starts[fit], sizes[fit])
                    rows.append((key.ravel(), np.repeat(lines[fit], key.shape[1]), own.ravel()))
            if rows:
                yield _batch(("key", "line", "own"), map(np.concatenate, zip(*rows)))
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key, one for each line whose key another line has too."""
    def repeated(key: np.ndarray) -> np.ndarray:
        same = np.concatenate([[False], key[1:] == key[:-1], [False]])
        return np.flatnonzero(same[:-1] | same[1:])

    for table in _whole_keys(batches):
        key = table.column("key").to_numpy()
        if not len(key):
            continue
        rows = repeated(key)
        key, line, own = key[rows], table.column("line").to_numpy()[rows], table.column("own").to_numpy()[rows]
        if not len(key):
            continue
        by = np.lexsort((line, key))
        key, line, own = key[by], line[by], own[by]
        new = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (line[1:] != line[:-1])]))
        key, line, own = key[new], line[new], np.logical_or.reduceat(own, new)
        rows = repeated(key)
        yield _batch(("key", "line", "own"), (key[rows], line[rows], own[rows]))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the lines that ``wanted`` lists for each document."""
    for batch in _slices(batches):
        found: dict[int, str] = {}
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
            hashes = {_hash(line): line for line in (text or "").split("\n")}
            found |= {line: hashes[line] for line in wanted if line in hashes}
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.string())], ["line", "text"])


def _same_start(a: str, b: str) -> int:
    """How many characters ``a`` and ``b`` start with alike."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def near(a: str, b: str) -> bool:
    """Whether two lines are near; what they start and end with alike is left out."""
    edits, start = allowed(min(len(a), len(b))), _same_start(a, b)
    a, b = a[start:], b[start:]
    end = _same_start(a[::-1], b[::-1])
    return within(a[:len(a) - end], b[:len(b) - end], edits)


def within(a: str, b: str, edits: int) -> bool:
    """Whether ``edits`` insertions, deletions and replacements turn ``a`` into ``b``.

    Each column of the distance table is two machine words, the steps up and down between
    neighbouring rows, cut to the band of rows that few enough edits can reach."""
    if abs(len(a) - len(b)) > edits:
        return False
    band = (1 << (2 * edits + 1)) - 1
    rows: dict[str, int] = {}
    for i, char in enumerate(a):
        rows[char] = rows.get(char, 0) | 1 << (i + edits)
    up, down, distance = band ^ ((1 << edits) - 1), 0, min(edits, len(a))  # distance in the band's lowest row
    top = 1 << (2 * edits)
    for j, char in enumerate(b):
        equal = rows.get(char, 0) >> j & band
        diagonal = ((((equal & up) + up) ^ up) | equal | down) & band
        right_up, right_down = (down | ~(diagonal | up)) & band, diagonal & up
        if j + edits < len(a):
            distance += not diagonal & top
        else:  # the last row is inside the band: walk along it
            last = 1 << (len(a) - 1 - j + edits)
            distance += bool(right_up & last) - bool(right_down & last)
        up, down = (right_down | ~((diagonal >> 1) | right_up)) & band, (diagonal >> 1) & right_up
        if distance > 3 * edits:
            return False
    return distance <= edits


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [near(a, b) for a, b in zip(batch.column("text").to_pylist(), batch.column("other_text").to_pylist())]
        yield batch.select(["line"]).filter(pa.array(found, pa.bool_()))


def _kept(text: str, gone: list[int] | None, shortest: int) -> tuple[str, int, int]:
    """A text without its repeated lines and those of ``gone``, how many lines it had, and how many went."""
    lines = text.split("\n")
    if not gone and len(set(lines)) == len(lines):
        return text, len(lines), 0
    out, seen, gone = [], set(), set(gone or ())
    for line in lines:
        if (len(line) < shortest and not line.strip(BLANK)) or (line not in seen and not (gone and _hash(line) in gone)):
            out.append(line)
        seen.add(line)
    return "\n".join(out), len(lines), len(lines) - len(out)


def _cut(shortest: int, lists: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            texts = zip(batch.column("text").to_pylist(), batch.column(lists).to_pylist())
            texts, counts, removed = zip(*[_kept(text, gone, shortest) if text else (text, 0, 0) for text, gone in texts])
            names = [n for n in batch.schema.names if n != lists]
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                             [*names, "lines", "lines_removed"])
    return run


def _texts_of(known: DataFrame, lines: DataFrame) -> DataFrame:
    wanted = lines.groupBy("doc_id").agg(F.collect_list("line").alias("wanted"))
    return (may_match(known, "doc_id", lines).join(wanted, "doc_id").select("text", "wanted").mapInArrow(_texts, "line long, text string")
            .groupBy("line").agg(F.min("text").alias("text")))


def _alike(edits: Column) -> Column:
    """Whether two lines' uses of characters allow for them to be that near: an edit changes two counts by one."""
    steps = [F.abs(F.shiftrightunsigned(uses, 8 * i).bitwiseAND(255) - F.shiftrightunsigned(f"other_{uses}", 8 * i).bitwiseAND(255))
             for uses in ("uses0", "uses1") for i in range(8)]
    return reduce(lambda a, b: a + b, [F.least(step, 256 - step) for step in steps]) <= 2 * edits


def _earliest(members: DataFrame) -> DataFrame:
    """Each line with the earliest of the first lines of its keys that it may be near."""
    names = ("line", "own", "first", "size", "uses0", "uses1")
    heads = members.groupBy("key").agg(F.min(F.struct("first", *[c for c in names if c != "first"])).alias("head"))
    heads = heads.select("key", *[F.col(f"head.{c}").alias(f"other_{c}") for c in names])
    edits = F.greatest(F.lit(1), F.least(F.lit(MOST_EDITS), F.expr("least(size, other_size) div 10")))
    pairs = members.join(heads, "key").where("other_first < first and (own or other_own)")
    pairs = pairs.where((F.abs(F.col("size") - F.col("other_size")) <= edits) & _alike(edits))
    pairs = pairs.groupBy("line", "first").agg(F.min(F.struct("other_first", "other_line")).alias("o"))
    return pairs.select("line", "first.doc_id", "o.other_line", F.col("o.other_first.doc_id").alias("other_id"))


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key, cut only between keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("key").to_numpy()
        if not held or held[-1].column("key")[-1].as_py() != key[-1]:
            cut = int(np.searchsorted(key, key[-1]))
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _meet(batches: Iterator[pa.RecordBatch], at_once: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Pairs of lines with a common key that may be near, the later one still standing; rows are sorted by key and size."""
    for table in _whole_keys(batches):
        key, line, own, near, doc_id, number, size = (
            table.column(n).to_numpy() for n in ("key", "line", "own", "near", "doc_id", "number", "size"))
        if not len(key):
            continue
        uses = np.stack([table.column(n).to_numpy() for n in ("uses0", "uses1")], axis=1).view(np.uint8)
        by = np.lexsort((number, doc_id))
        place = np.empty(len(by), np.int64)
        place[by] = np.cumsum(np.concatenate([[False], (np.diff(doc_id[by]) != 0) | (np.diff(number[by]) != 0)]))
        edits = np.clip(size // 10, 1, MOST_EDITS)
        spot = (np.cumsum(np.concatenate([[False], key[1:] != key[:-1]])) << 40) + size
        others = np.searchsorted(spot, spot + edits, "right") - np.arange(len(key)) - 1  # rows after each that are not too long
        total, start = np.cumsum(others), 0
        while start < len(key):
            stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + at_once, "right")))
            count = others[start:stop]
            a = np.repeat(np.arange(start, stop), count)
            b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count)
            most, later = 2 * edits[a], np.where(place[a] > place[b], a, b)
            earlier = a + b - later
            found = np.flatnonzero((place[later] > place[earlier]) & ~near[later] & (own[a] | own[b]))
            steps = uses[later[found]] - uses[earlier[found]]  # modulo 256, as they were counted
            found = found[np.minimum(steps, -steps).sum(axis=1, dtype=np.int64) <= most[found]]
            later, earlier, start = later[found], earlier[found], stop
            if len(found):
                yield _batch(("line", "doc_id", "other_line", "other_id"), (line[later], doc_id[later], line[earlier], doc_id[earlier]))


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line once that ``_meet`` pairs with another."""
    seen: set[int] = set()
    for pairs in _meet(batches):
        line, doc_id = (np.concatenate([pairs.column(a), pairs.column(b)]) for a, b in (("line", "other_line"), ("doc_id", "other_id")))
        line, at = np.unique(line, return_index=True)
        new = np.array([i not in seen for i in line.tolist()])
        seen.update(line[new].tolist())
        yield _batch(("line", "doc_id"), (line[new], doc_id[at[new]]))


def _couples(line: str) -> np.ndarray:
    """How often a line has each kind of two neighbouring characters; an edit changes four of these counts by one at most."""
    chars = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(np.bincount((chars[:-1] * np.uint32(31) + chars[1:]) % 251, minlength=251), 255).astype(np.int16)


def _near_earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line once that is near one that ``_meet`` pairs it with. A line that is found meets no more."""
    texts: dict[int, str] = {}
    couples: dict[int, np.ndarray] = {}

    def read() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts.update(zip(batch.column("line").to_pylist(), batch.column("text").to_pylist()))
            yield batch

    gone: set[int] = set()
    for pairs in _meet(read()):
        for part in _slices(iter([pairs]), 1 << 14):
            both = [(a, b) for a, b in zip(part.column("line").to_pylist(), part.column("other_line").to_pylist()) if a not in gone]
            if not both:
                continue
            for line in {line for pair in both for line in pair if line not in couples}:
                couples[line] = _couples(texts[line])
            steps = np.abs(np.stack([couples[a] for a, _ in both]) - np.stack([couples[b] for _, b in both])).sum(axis=1)
            gone.update(a for (a, b), n in zip(both, steps.tolist()) if n <= 4 * MOST_EDITS and a not in gone and near(texts[a], texts[b]))
    yield _batch(("line",), [list(gone)])


def _others(known: DataFrame, members: DataFrame, gone: DataFrame) -> DataFrame:
    """The lines that aren't ``gone`` but near any earlier one of their keys.

    Pairs stay inside the task that has their key: first it names the lines that have a possible partner, then it gets the
    texts of these and compares them. So what is written grows with the lines, not with their pairs."""
    def by_key(members: DataFrame, *more: str) -> DataFrame:
        rows = members.join(gone.withColumn("near", F.lit(True)), "line", "left").select(
            "key", "line", "own", F.coalesce("near", F.lit(False)).alias("near"), "first.doc_id", "first.number", "size", "uses0", "uses1", *more)
        return rows.repartition("key").sortWithinPartitions("key", "size")

    met = save(by_key(members).mapInArrow(_met, "line long, doc_id long").distinct())
    texts = save(_texts_of(known, met))
    members = may_match(members, "line", met).join(texts, "line")
    return by_key(members, "text").mapInArrow(_near_earlier, "line long").distinct()


def _near(known: DataFrame, pairs: DataFrame) -> DataFrame:
    """The lines of ``pairs`` that are near their other line."""
    pairs = save(pairs)
    texts = save(_texts_of(known, pairs.select("line", "doc_id").union(pairs.select("other_line", "other_id")).distinct()))
    return (pairs.select("line", "other_line").join(texts, "line")
            .join(texts.select(F.col("line").alias("other_line"), F.col("text").alias("other_text")), "other_line")
            .select("line", "text", "other_text").mapInArrow(_verify, "line long").distinct())


def line_dedup(docs: DataFrame, shortest: int = 20) -> DataFrame:
    """``docs`` without the lines that stand earlier, exactly or but for few edits.

    ``docs`` needs ``doc_id`` and ``text``. Lines are ordered by document id, then by place; all are
    judged on the input, so a line goes also if the earlier one goes itself. Lines of fewer than
    ``shortest`` characters go only if the same text holds an equal line before them; blank ones
    stay. Returns the rows with their other columns, the shortened ``text``,
    and the numbers ``lines`` and ``lines_removed``; input columns of these names are replaced.

    A null or empty text has no lines and stays as it is. A row without id loses only lines that it
    repeats exactly itself. Rows that share an id count as one document: each keeps its own copy.
    """
    docs = docs.drop("lines", "lines_removed").withColumn("text", F.col("text").cast("string"))
    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    places = save(known.mapInArrow(_places(shortest), "line long, doc_id long, number long, size long, uses0 long, uses1 long"))
    first = save(places.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("first"), *[F.min(c).alias(c) for c in ("size", "uses0", "uses1")]))

    keys = known.select("text").mapInArrow(_keys(shortest), "key long, line long, own boolean")
    shared = save(keys.repartition("key").sortWithinPartitions("key").mapInArrow(_shared, keys.schema))
    members = save(shared.join(first, "line"))
    free_shuffles(docs.sparkSession)
    gone = save(_near(known, _earliest(members)))
    free_shuffles(docs.sparkSession)
    gone = gone.union(_others(known, members, gone)).distinct().withColumn("near", F.lit(True))
    first = first.select("line", "first")

    standing = places.select("line", "doc_id").distinct().join(first, "line").join(gone, "line", "left")
    lists = "gone" + "_" * max(map(len, docs.columns))  # a name that no input column has
    gone = (standing.where(F.col("near") | (F.col("first.doc_id") < F.col("doc_id")))
            .groupBy(F.col("doc_id").alias(f"{lists}id")).agg(F.collect_list("line").alias(lists)))
    joined = docs.join(gone, F.col("doc_id").cast("long") == F.col(f"{lists}id"), "left").drop(f"{lists}id")
    schema = StructType([*docs.schema.fields, StructField("lines", LongType()), StructField("lines_removed", LongType())])
    return joined.mapInArrow(_cut(shortest, lists), schema)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents under ``root`` without lines that stand earlier."""
    return line_dedup(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
