"""Request access, outcome shape and id assignment shared by the change jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.lineage import run_folder
from wardline.operators.sequence import number_in_order
from wardline.plans.common import Hospital
from wardline.sources.requests import parse_requests
from wardline.sources.sinks import write_table


@dataclass
class ChangeResult:
    """Outcome rows of a job plus the new versions of the tables it changed.

    ``requests`` has one row per request where ``outcomes`` has another grain."""

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    requests: DataFrame | None = None

    def write(self, out: str) -> DataFrame:
        """Write outcomes, rejected requests and every changed table under ``out``; the outcomes as written."""
        write_table(self.outcomes, f"{out}/outcomes")
        written = self.outcomes.sparkSession.read.schema(self.outcomes.schema).parquet(f"{out}/outcomes")
        requests = written if self.requests is None else self.requests
        if "reason" in requests.columns:
            write_table(requests.filter(~F.col("accepted")), f"{out}/rejected")
        for name, df in self.tables.items():
            write_table(df, f"{out}/{name}")
        return written


def requests_of(h: Hospital, *kinds: str) -> DataFrame:
    """Parsed requests of the given kinds, one row per request_seq."""
    raw = h.table("change_requests", distinct=False).filter(F.col("kind").isin(*kinds))
    return parse_requests(raw)


def max_id(df: DataFrame, col: str) -> int:
    """The largest stored id (0 for an empty table): one scalar to the driver."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(accepted: DataFrame, seq: str, name: str, base: int) -> DataFrame:
    """Give the n-th accepted request (in ``seq`` order) the id ``base + n``."""
    return number_in_order(accepted, seq, name, start=base + 1)


def text(name: str) -> Column:
    return F.col(name)


def null_if_empty(col: Column) -> Column:
    return F.when(col != "", col)


def finish(result: ChangeResult, out: str | None) -> DataFrame:
    """Write a job's result under ``out``, or a folder of this run, and return its outcomes."""
    return result.write(out or run_folder(result.outcomes.sparkSession, "changes"))
