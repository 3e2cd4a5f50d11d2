"""Fill-in-the-middle texts: a stretch of each text moves to its end, so that a model learns to fill gaps.

Two cuts part a text into prefix, middle and suffix. Each part gets a sentinel in front, and two
neighbouring blocks then change places:

    psm: <P>prefix<S>suffix<M>middle
    spm: <S>suffix<P>prefix<M>middle

Blocks change places by three reversals inside one buffer. The same rotation the other way round
restores the text, byte for byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wardline.llm import words as W

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SCHEMA = "doc_id long, units long, form string, prefix_chars long, middle_chars long, output string"


def rotate(block: np.ndarray, by: int) -> None:
    """Exchange the first ``by`` bytes of ``block`` with the rest."""
    for part in (block[:by], block[by:], block):
        part[:] = part[::-1]


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """``text`` with the bytes between its two cuts at the end."""
    buffer = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    view = np.frombuffer(buffer, np.uint8)
    if form == "psm":
        rotate(view[middle:], suffix - middle)
    else:
        rotate(view, suffix)
    return bytes(buffer)


def put_back(output: bytes, form: str) -> bytes:
    """The text from which ``rearrange`` made ``output``."""
    buffer = bytearray(output)
    view = np.frombuffer(buffer, np.uint8)
    if form == "psm":
        suffix = buffer.index(SUFFIX)
        rotate(view[suffix:], buffer.index(MIDDLE) - suffix)
    else:
        rotate(view, buffer.index(PREFIX))
    del view  # a buffer in view keeps its size
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(sentinel)
        del buffer[at:at + len(sentinel)]
    return bytes(buffer)


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2**32 that depend on nothing but the seed and the id."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return np.frombuffer(digest[:16], ">u4").tolist()


def _rearranged(seed: int, rate: int, spm_rate: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for row, end, data, offsets in W.slices(batch.column("text")):
                words, whole, rows = W.find_words(data, offsets), data.tobytes(), []
                for i, doc_id in enumerate(doc_ids.slice(row, end - row).to_pylist()):
                    start, stop = int(offsets[i]), int(offsets[i + 1])
                    text = whole[start:stop]
                    ends = words.ends[words.first[i]:words.first[i + 1]] - start
                    if text and (not len(ends) or ends[-1] < len(text)):
                        ends = np.append(ends, len(text))  # blanks after the last word
                    one, two, changed, spm = _draws(seed, doc_id)
                    if not text or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)) or changed % 100 >= rate:
                        rows.append((doc_id, len(ends), "plain", None, None, text))
                        continue
                    first, second = (int(ends[n - 1]) if n else 0 for n in sorted((one % (len(ends) + 1), two % (len(ends) + 1))))
                    form = "spm" if spm % 100 < spm_rate else "psm"
                    sizes = [len(text[a:b].decode()) for a, b in ((0, first), (first, second))]
                    rows.append((doc_id, len(ends), form, *sizes, rearrange(text, first, second, form)))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([*columns[:-1], columns[-1].cast(pa.string())],
                                                 [c.split()[0] for c in SCHEMA.split(", ")])
    return run


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80) -> DataFrame:
    """Rearrange ``rate`` percent of the texts, ``spm_rate`` percent of these with the suffix first.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Cuts lie after a word or at
    either end of the text, and depend on the id and ``seed`` alone, so rows that share an id are cut
    at the same draws. Returns one row per input row: ``doc_id``, ``units`` (words with the blanks before
    them, and blanks at the end), ``form`` (``plain``, ``psm`` or ``spm``), the characters before the
    first cut and between the two (null if plain), and ``output``.

    A text that is null, empty or holds a sentinel itself stays as it is, a null one as an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_rearranged(seed, rate, spm_rate), SCHEMA)


def _restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forms = batch.column("form").to_pylist()
        texts = [None if o is None else o.as_py() if f in (None, "plain") else put_back(o.as_py().encode(), f).decode()
                 for o, f in zip(batch.column("output"), forms)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])


def restore(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` (``form``, ``output``) with the original ``text``, which replaces a column of that name."""
    kept = rearranged.drop("text")
    return kept.mapInArrow(_restored, StructType([*kept.schema.fields, StructField("text", StringType())]))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange the documents under ``root`` and restore them; returns sizes and digests."""
    done = restore(fill_in_middle(spark.read.parquet(f"{root}/documents.parquet")))
    return done.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
