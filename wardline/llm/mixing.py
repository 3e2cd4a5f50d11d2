"""Mix documents of many sources to target weights, on DataFrame functions only.

Sources form a tree: domain, language, source. Leaf weights add up towards the root, and the
token budget flows down along them. A node that cannot fill its share, even by repeating its
documents, leaves the rest to its siblings; only when all of them are full does it fall to the
level above. Each leaf then takes whole epochs of its documents and, of one epoch more, the
first documents in a seeded random order that fit what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from wardline.operators.lineage import save

LEVELS = ("domain", "lang", "source")
BUCKET_DOCS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def _fill(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its nodes by ``weight``, none above its ``supply``.

    Nodes are filled in the order in which they run out as the budget rises. Before each one,
    the rest of the budget over the rest of the weight is the share per weight if no further
    node ran out; the true share is the largest of these.
    """
    family = Window.partitionBy(*parents)
    nodes = nodes.withColumn("fullness", F.col("supply") / F.col("weight"))
    order = family.orderBy("fullness", *LEVELS)
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("supply").over(earlier), F.lit(0.0))
    nodes = nodes.withColumn("share", left / F.sum("weight").over(later))
    return (nodes.withColumn("share", F.max("share").over(family))
            .withColumn("budget", F.least("supply", F.greatest(F.lit(0.0), F.col("share") * F.col("weight"))))
            .drop("fullness", "share"))


def leaf_budgets(leaves: DataFrame, budget: float) -> DataFrame:
    """``leaves`` (the three levels, ``weight`` above 0, ``supply``) with each one's part of ``budget``."""
    inner = [F.sum(c).alias(c) for c in ("weight", "supply")]
    domains = leaves.groupBy("domain").agg(*inner).select(
        "*", *[F.lit(None).cast("string").alias(c) for c in LEVELS[1:]], F.lit(float(budget)).alias("budget"), F.lit(0).alias("root"))
    domains = _fill(domains, ["root"]).select("domain", "budget")
    languages = leaves.groupBy("domain", "lang").agg(*inner).withColumn("source", F.lit(None).cast("string"))
    languages = _fill(_under(languages, domains, ["domain"]), ["domain"]).select("domain", "lang", "budget")
    return _fill(_under(leaves, languages, ["domain", "lang"]), ["domain", "lang"])


def _under(nodes: DataFrame, parents: DataFrame, by: list[str]) -> DataFrame:
    """Nodes with their parent's budget; null names count as names."""
    parents = parents.select(*[F.col(c).alias(f"parent_{c}") for c in by], "budget")
    same = [F.col(c).eqNullSafe(F.col(f"parent_{c}")) for c in by]
    return nodes.join(parents, same).drop(*[f"parent_{c}" for c in by])


def _order(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))


def mix(docs: DataFrame, weights: DataFrame | None = None, budget: float | None = None,
        max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Documents repeated or left out so that sources meet their weights.

    ``docs`` needs ``doc_id``, ``text``, ``domain``, ``lang`` and ``source``. ``weights`` gives
    leaves (the three levels) a ``weight``; a leaf it does not name, or names with null, weighs 1,
    and one of weight 0 or less takes no part. ``budget`` is in words and defaults to those of
    ``docs``. No document is taken more than ``max_epochs`` times.

    Returns the rows of ``docs`` with ``mix_tokens``, the words of the text, and ``mix_epoch``, from 0;
    a document taken n times is n rows. Null names are leaves of their own. A text without words
    costs nothing. Rows that share a ``doc_id`` within a leaf are taken together or not at all.
    Columns of ``docs`` named like the two new ones are replaced.
    """
    docs = docs.drop("mix_epoch").withColumn("mix_tokens", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    sized = save(docs.select("doc_id", *LEVELS, "mix_tokens"))
    leaves = sized.groupBy(*LEVELS).agg(F.sum("mix_tokens").alias("tokens"), F.count("*").alias("docs"))
    if weights is None:
        leaves = leaves.withColumn("weight", F.lit(1.0))
    else:
        named = weights.groupBy(*[F.col(c).alias(f"to_{c}") for c in LEVELS]).agg(F.max("weight").cast("double").alias("weight"))
        leaves = (leaves.join(named, [F.col(c).eqNullSafe(F.col(f"to_{c}")) for c in LEVELS], "left")
                  .drop(*[f"to_{c}" for c in LEVELS]).fillna(1.0, "weight"))
    leaves = save(leaves.where("weight > 0").withColumn("supply", F.col("tokens") * F.lit(float(max_epochs))))
    if budget is None:
        budget = sized.agg(F.sum("mix_tokens")).first()[0] or 0
    tokens = F.greatest(F.col("tokens"), F.lit(1))
    plan = (leaf_budgets(leaves, budget)
            .withColumn("epochs", F.floor(F.col("budget") / tokens + 1e-9).cast("int"))
            .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("tokens")) + 1e-6)
            .withColumn("buckets", F.ceil(F.col("docs") / BUCKET_DOCS))
            .select(*[F.col(c).alias(f"leaf_{c}") for c in LEVELS], "epochs", "rest", "buckets"))
    plan = save(plan)
    same_leaf = [F.col(c).eqNullSafe(F.col(f"leaf_{c}")) for c in LEVELS]
    leaf = [f"leaf_{c}" for c in LEVELS]

    # Where the last epoch ends: first the bucket of the random order, then the document in it.
    placed = (sized.join(plan, same_leaf).where(F.col("epochs") < max_epochs)
              .withColumn("place", _order(seed, F.col("epochs")))
              .withColumn("bucket", F.floor((F.col("place") / 2.0**64 + 0.5) * F.col("buckets"))))
    upto = Window.partitionBy(*leaf).orderBy("bucket")
    buckets = (placed.groupBy(*leaf, "bucket", "rest").agg(F.sum("mix_tokens").alias("tokens"))
               .withColumn("before", F.sum("tokens").over(upto) - F.col("tokens")))
    last = (buckets.where("before <= rest").groupBy(*[F.col(c).alias(f"cut_{c}") for c in leaf])
            .agg(F.max("bucket").alias("cut_bucket"), F.max("before").alias("before")))
    within = Window.partitionBy(*leaf).orderBy(F.struct("place", "doc_id")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (placed.join(last, [F.col(c).eqNullSafe(F.col(f"cut_{c}")) for c in leaf] + [F.col("bucket") == F.col("cut_bucket")])
            .withColumn("upto", F.col("before") + F.sum("mix_tokens").over(within))
            .groupBy(*leaf, "cut_bucket")
            .agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.struct("place", "doc_id"))).alias("end")))
    ends = ends.select(*[F.col(c).alias(f"end_{c}") for c in leaf], "cut_bucket", "end")
    plan = save(plan.join(ends, [F.col(c).eqNullSafe(F.col(f"end_{c}")) for c in leaf], "left")
                .drop(*[f"end_{c}" for c in leaf]))

    place = _order(seed, F.col("epochs"))
    bucket = F.floor((place / 2.0**64 + 0.5) * F.col("buckets"))
    taken = (bucket < F.col("cut_bucket")) | ((bucket == F.col("cut_bucket")) & (F.struct(place, F.col("doc_id")) <= F.col("end")))
    copies = F.col("epochs") + F.coalesce(taken, F.lit(False)).cast("int")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", *LEVELS)  # columns may be named like those of the plan
    return (rows.join(plan, same_leaf).withColumn("copies", copies).where("copies > 0")
            .select("row.*", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("mix_epoch")))
