"""User accounts: profiles without password hashes, and last-login bookkeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["user_id", "username", "full_name", "role", "email", "last_login"]


def user_profiles(users: DataFrame, ids: DataFrame | None = None, usernames: DataFrame | None = None,
                  active_only: bool = False) -> DataFrame:
    """Account profiles, never the password hash.

    ``ids`` and ``usernames`` are one-column DataFrames; given both, an account
    matching either is listed. Usernames compare exactly, as stored.
    """
    rows = users
    if active_only:
        rows = rows.filter(F.coalesce(F.col("is_active"), F.lit(False)))
    wanted = []
    if ids is not None:
        wanted.append(rows.join(ids.select(F.col(ids.columns[0]).cast("bigint").alias("user_id")).distinct(),
                                "user_id", "left_semi"))
    if usernames is not None:
        wanted.append(rows.join(usernames.select(F.col(usernames.columns[0]).alias("username")).distinct(),
                                "username", "left_semi"))
    if wanted:
        rows = wanted[0] if len(wanted) == 1 else wanted[0].unionByName(wanted[1]).dropDuplicates(["user_id"])
    return rows.select(*PROFILE_COLUMNS)


def record_logins(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Apply a log of successful sign-ins (user_id, signed_in_at): each active user's last login.

    Only active accounts are updated, and a later sign-in never loses to an
    earlier one, so the log may arrive in any order and be applied in any
    number of pieces. The latest time per user is a partial aggregate.
    """
    latest = (logins.filter(F.col("signed_in_at").isNotNull()).groupBy("user_id")
              .agg(F.max("signed_in_at").alias("_seen")))
    joined = users.join(latest, "user_id", "left")
    active = F.coalesce(F.col("is_active"), F.lit(False))
    newer = F.col("_seen").isNotNull() & (F.col("last_login").isNull() | (F.col("_seen") > F.col("last_login")))
    return joined.withColumn("last_login", F.when(active & newer, F.col("_seen")).otherwise(F.col("last_login"))) \
        .select(*users.columns)
