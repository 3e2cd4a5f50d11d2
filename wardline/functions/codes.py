"""Display codes and generated identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def padded(prefix: str, value: Column, width: int) -> Column:
    """Prefix plus the number zero-padded to at least ``width`` digits, never truncated."""
    return F.when(value.isNotNull(), F.concat(F.lit(prefix), F.format_string(f"%0{width}d", value)))
