"""First-come resolution of requests that compete for unique keys.

Requests are judged as if one at a time in arrival order: a request is
accepted unless an earlier *accepted* request holds one of its keys. A single
"first per key" pass is wrong (a request beaten by a rejected one would be
rejected too), so the resolution runs in rounds:

1. every undecided request that has the lowest sequence number on all of its
   keys is accepted (no two such requests share a key);
2. every undecided request sharing a key with one just accepted is rejected;
3. repeat until nothing is undecided.

This is the greedy maximal independent set of the conflict graph, computed
with grouped minima and joins; each round is checkpointed so lineage stays
short, and the number of rounds is the longest chain of conflicts, not the
number of requests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.lineage import cut


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def first_come(candidates: DataFrame, seq: str, keys: list[str]) -> DataFrame:
    """Sequence numbers of the candidates accepted in first-come order.

    ``candidates`` holds ``seq`` (unique) and the key columns; a NULL key
    never clashes. Candidates must already have passed every check that
    does not depend on other candidates.
    """
    undecided = cut(candidates.select(seq, *keys))
    accepted: list[DataFrame] = []
    while not undecided.isEmpty():
        late = []
        for k in keys:
            holders = undecided.filter(F.col(k).isNotNull()).select(seq, k)
            first = holders.groupBy(k).agg(F.min(seq).alias("_first"))
            late.append(holders.join(first, k).filter(F.col(seq) != F.col("_first")).select(seq))
        ready = cut(undecided.join(_union(late), seq, "left_anti"))
        beaten = _union([undecided.join(ready.select(k).filter(F.col(k).isNotNull()), k, "left_semi").select(seq)
                         for k in keys])
        accepted.append(ready.select(seq))
        undecided = cut(undecided.join(ready.select(seq), seq, "left_anti").join(beaten, seq, "left_anti"))
    if not accepted:
        return candidates.select(seq).limit(0)
    return cut(_union(accepted))


def first_accepted(accepted: DataFrame, seq: str, key: str, name: str) -> DataFrame:
    """Per key value, the lowest sequence number among accepted requests holding it."""
    return accepted.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(seq).alias(name))
