"""Change requests applied as they arrive, each kind on its own, with the outcome of the kind's batch job.

A batch of requests is judged against the tables that the kind's earlier requests left. Each kind keeps
a chain of states: the decisions of a range of requests, the changed tables after them, and the state
before. Requests that arrive in order add a state to the chain. A late one goes back to the last state
that it cannot change, and all requests after that state are judged again in their order, which
corrects earlier decisions.

Everything lies under one folder: ``requests`` has each request once, parted by kind, so that a kind reads no others;
``states`` has the decisions and tables, and ``chain`` a row for each finished state. Streams begun by earlier versions also have
requests in ``log``. A batch that is repeated after a stop starts from the states of the batches before it.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wardline.operators.lineage import run_folder
from wardline.plans.changes.kinds import JOBS, decisions
from wardline.plans.common import Hospital
from wardline.schemas import TABLES
from wardline.sources.sinks import write_table
from wardline.streaming.jobs import read_stream, start

STATE = "kind string, batch bigint, last_seq bigint, folder string, before string, tables array<string>"
LOGGED = StructType([*TABLES["change_requests"].fields, StructField("batch", LongType())])
DECISION = "request_seq bigint, kind string, accepted boolean, reason string, entity_id bigint"


def _rows(spark: SparkSession, schema, *folders: str) -> DataFrame:
    """What was written to ``folders`` so far, which may be nothing."""
    found = []
    for folder in folders:
        try:
            found.append(spark.read.schema(schema).parquet(folder))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def chains(spark: SparkSession, out: str, before_batch: int | None = None) -> dict[str, list[Row]]:
    """Each kind's states in force, the latest first. There is one row per kind and batch to look at."""
    states = _rows(spark, STATE, f"{out}/chain")
    if before_batch is not None:
        states = states.filter(F.col("batch") < before_batch)
    by_folder = {r["folder"]: r for r in states.collect()}
    found = {}
    for kind in {r["kind"] for r in by_folder.values()}:
        state = max((r for r in by_folder.values() if r["kind"] == kind), key=lambda r: (r["batch"], r["folder"]))
        found[kind] = []
        while state is not None:
            found[kind].append(state)
            state = by_folder.get(state["before"])
    return found


class RequestApplier:
    """Applies micro-batches of requests to the tables under ``tables_root``; results go to ``out``."""

    def __init__(self, spark: SparkSession, tables_root: str, out: str, at_once: int = 4):
        self.spark, self.tables_root, self.out, self.at_once = spark, tables_root, out, at_once

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self._logged().filter(F.col("batch") < batch_id).select("request_seq")
        new = batch.filter(F.col("kind").isin(*JOBS)).dropDuplicates(["request_seq"]).join(earlier, "request_seq", "left_anti")
        new = new.select(*TABLES["change_requests"].fieldNames(), F.lit(batch_id).cast("bigint").alias("batch"))
        new.write.mode("append").partitionBy("kind").parquet(f"{self.out}/requests")
        log = self._logged()
        spans = (log.filter(F.col("batch") == batch_id).groupBy("kind")
                 .agg(F.min("request_seq").alias("first"), F.max("request_seq").alias("last")).collect())
        current = chains(self.spark, self.out, batch_id)
        with ThreadPoolExecutor(self.at_once) as pool:
            done = list(pool.map(lambda r: self._apply(r, log, current.get(r["kind"], []), batch_id), spans))
        if done:
            write_table(self.spark.createDataFrame(done, STATE).coalesce(1), f"{self.out}/chain", append=True)

    def _logged(self) -> DataFrame:
        return _rows(self.spark, LOGGED, f"{self.out}/requests", f"{self.out}/log")

    def _apply(self, span: Row, log: DataFrame, chain: list[Row], batch_id: int) -> tuple:
        """Judge the kind's requests from the last state on that the first new one cannot change."""
        kind = span["kind"]
        before = next((s for s in chain if s["last_seq"] < span["first"]), None)
        requests = log.filter(F.col("kind") == kind)
        tables = {}
        if before is not None:
            requests = requests.filter(F.col("request_seq") > before["last_seq"])
            tables = {name: self.spark.read.parquet(f"{before['folder']}/{name}") for name in before["tables"]}
        result = JOBS[kind][0](Hospital(self.spark, self.tables_root, {**tables, "change_requests": requests}))
        folder = f"{self.out}/states/{kind}/{batch_id}-{uuid.uuid4().hex}"
        write_table(decisions(kind, result), f"{folder}/decisions")
        judged = self.spark.read.schema(DECISION).parquet(f"{folder}/decisions")
        write_table(judged.filter(~F.col("accepted")), f"{folder}/rejected")
        for name, df in result.tables.items():
            write_table(df, f"{folder}/{name}")
        last = max([span["last"], *[s["last_seq"] for s in chain]])
        return kind, batch_id, last, folder, before and before["folder"], list(result.tables)


def current_decisions(spark: SparkSession, out: str) -> DataFrame:
    """The decision on every request so far, as corrected by late ones."""
    folders = [f"{s['folder']}/decisions" for chain in chains(spark, out).values() for s in chain]
    return spark.read.schema(DECISION).parquet(*folders) if folders else spark.createDataFrame([], DECISION)


def current_table(spark: SparkSession, out: str, kind: str, name: str) -> DataFrame:
    """Table ``name`` as the requests of ``kind`` so far left it."""
    return spark.read.parquet(f"{chains(spark, out)[kind][0]['folder']}/{name}")


def apply_requests(spark: SparkSession, source: str, tables_root: str, out: str, checkpoint: str,
                   every: str | None = None, max_files: int | None = None, layout: str = "export"):
    """Start to apply requests that land under ``source``; decisions and changed tables go to ``out``."""
    writer = (read_stream(spark, source, "change_requests", max_files, layout).writeStream
              .foreachBatch(RequestApplier(spark, tables_root, out)).option("checkpointLocation", checkpoint))
    return start(writer, every)


def stream_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply all requests available under ``root`` as a stream; the decision on each of them."""
    folder = out or run_folder(spark, "requests")
    apply_requests(spark, root, root, folder, f"{folder}/checkpoint").awaitTermination()
    return current_decisions(spark, folder)
