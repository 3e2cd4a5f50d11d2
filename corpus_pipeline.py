"""From raw documents to token ids: filter, clean, deduplicate, mix, encode.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of the tables, and works on all
that the stage before it kept. All but the last return the columns of ``docs``. A stage's result
is written as Parquet and read again, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wardline.llm import bpe_automaton, line_dedup, mixing, ngram_join, quality
from wardline.operators.lineage import save
from wardline.operators.prefilter import without


def _parted(docs: DataFrame) -> DataFrame:
    """What the operators read, with all other columns in one, so that none has the name of a new column."""
    return docs.select("doc_id", "text", "lang", "source", F.struct(*[c for c in docs.columns if c != "text"]).alias("others"))


def _whole(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows made from ``_parted`` ones, with the columns of ``docs``."""
    return rows.select(*[F.col("text" if c == "text" else f"others.{c}") for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels under ``root``, does not reject."""
    return _whole(quality.score(_parted(docs), quality.fit_tables(spark, root)).where("score >= 0.5"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without lines that stand earlier, exactly or but for few edits; emptied documents go."""
    cleaned = line_dedup.line_dedup(_parted(docs)).where("lines_removed = 0 or text <> ''")
    return _whole(cleaned, docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return without(docs, "doc_id", save(ngram_join.near_documents(docs).where("component_id <> doc_id").select("doc_id").distinct()))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """As many words as before, spread evenly over languages and then sources; no document more than twice."""
    return _whole(mixing.mix(_parted(docs).withColumn("domain", F.lit("all")), max_epochs=2), docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and the number of them."""
    done = bpe_automaton.encode_and_decode(docs, bpe_automaton.read_tokenizer())
    return done.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"))


STAGES = [
    ("quality filter", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, root))
    return docs
