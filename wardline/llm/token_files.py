"""Token files: documents as ids, packed word by word, in ascending document order.

A file row is a run of whole documents: their ids and id counts, the words that hold the
token ids (``simple8b``), and the word at which each block of ids starts. Each document ends
with an end id. Rows carry their file part and the ids before them in it, so a reader knows
every document's place in the whole token stream without reading what comes before.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from wardline.llm import simple8b
from wardline.llm.pieces import PieceIds, Splitter, in_symbols, text_runs, worker_table
from wardline.operators.lineage import new_folder

#: How byte-level tokenizers cut text into pieces.
BYTE_LEVEL = r" ?[\p{L}]+|'(?:s|t|re|ve|m|ll|d)| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
SCHEMA = ("part int, first long, n_ids int, doc_id array<long>, doc_ids array<int>, "
          "block_starts array<int>, words binary")


def byte_encoder(definition: str, most: int = 250_000) -> tuple[Splitter, PieceIds]:
    """What cuts a text into pieces and what gives their ids, from the text of a tokenizer's JSON file.

    It remembers about ``most`` pieces."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task is one thread's work
    tokenizer = Tokenizer.from_str(definition)
    split, model = Splitter(tokenizer, BYTE_LEVEL), tokenizer.model

    def encode(pieces: list[str]) -> list[list[int]]:
        symbols = in_symbols("\0".join(pieces)).split(in_symbols("\0"))  # all at once, unless a piece holds the joint
        if len(symbols) != len(pieces):
            symbols = map(in_symbols, pieces)
        return [[split.added[p]] if p in split.added else [t.id for t in model.tokenize(s)] for p, s in zip(pieces, symbols)]

    return split, PieceIds(encode, most)


def _write(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with worker_table((BYTE_LEVEL, hash(definition)), lambda: byte_encoder(definition)) as (split, ids_of):
            part, before = TaskContext.get().partitionId(), 0
            for batch in batches:
                doc_ids = batch.column("doc_id")
                for row, texts in text_runs(batch.column("text")):
                    ids, starts = ids_of([split(t) for t in texts])
                    ids = np.insert(ids, starts[1:], end_id)
                    words, block_starts = simple8b.pack(ids)
                    columns = [[part], [before], [len(ids)], [doc_ids.slice(row, len(texts)).to_pylist()],
                               [(np.diff(starts) + 1).tolist()], [block_starts.tolist()], [words.astype("<u8").tobytes()]]
                    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()),
                             pa.list_(pa.int32()), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                     [c.split()[0] for c in SCHEMA.split(", ")])
                    before += len(ids)
    return run


def write_token_files(docs: DataFrame, tokenizer: str, out: str, end_id: int = 0) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) with the byte-level BPE of ``tokenizer``, the text of
    its JSON file, and write token files to the new folder ``out``.

    A null or empty text is one end id. Rows without ``doc_id`` come first; rows that share one
    stand next to each other, ordered by text. An empty table gives a folder without rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_write(tokenizer, end_id), SCHEMA).write.option("compression", "zstd").parquet(out)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = {name: batch.column(name)[row] for name in batch.schema.names}
            words = np.frombuffer(one["words"].as_py(), "<u8")
            ids = simple8b.unpack(words, np.asarray(one["block_starts"].as_py(), np.int64), one["n_ids"].as_py())
            sizes = one["doc_ids"].values.to_numpy()
            ends = np.cumsum(sizes, dtype=np.int64)
            start = one["start"].as_py()
            tokens = pa.LargeListArray.from_arrays(np.concatenate([[0], ends]), ids.astype(np.int64)).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [one["doc_id"].values, pa.array(start + ends - sizes), pa.array(sizes.astype(np.int64)), tokens,
                 pa.array([zlib.crc32(own.astype("<u4").tobytes()) for own in np.split(ids, ends[:-1])], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids", "ids_crc32"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a folder of token files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` with the end id, ``ids``, and ``ids_crc32`` over them as little-endian 32-bit numbers."""
    rows = spark.read.schema(SCHEMA).parquet(folder)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file part
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # A part is a file's worth of rows, so ``parts`` has a few bytes for each file and can go to every task.
    return (rows.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("first"))
            .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids array<long>, ids_crc32 long"))


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the documents under ``root`` as token files and return what a reader finds in them.

    ``tokenizer`` is the path of a byte-level BPE tokenizer's JSON file."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    out = new_folder(spark, "tokens")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), definition, out)
    return read_token_files(spark, out).drop("ids")
