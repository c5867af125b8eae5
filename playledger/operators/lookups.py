"""Finding stored profiles by the platform's account id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.functions.measures import zero_if_null, total_value
from playledger.operators.ordering import get_top_n_per_group
from playledger.scratch import materialize

_PROFILE_COLUMNS = [
    "nickname",
    "country",
    "account_level",
    "first_seen",
    "last_updated",
]


def find_profiles(
    asked: DataFrame, profiles: DataFrame, snapshots: DataFrame, sessions: DataFrame
) -> DataFrame:
    """One row per distinct `account_id` that is `asked` for, compared exactly; nulls are skipped.

    A profile that is `found` comes with its attributes, its number of snapshots in stored runs, and
    the run and total value of the latest. Of several profiles with one account id the first counts.
    """
    ids = asked.select("account_id").dropna().distinct()
    holders = get_top_n_per_group(
        ids.join(profiles, "account_id", "left"), ["account_id"], ["id"], 1
    )
    # Written down, a short list is known to be short, and the snapshots are not shuffled for it.
    chosen = materialize(
        holders.selectExpr("account_id", "id AS profile_id", *_PROFILE_COLUMNS)
    )
    order = F.struct(
        "parse_time", "session_id", "id", total_value().alias("total_value")
    )
    visits = (
        snapshots.join(chosen.select("profile_id"), "profile_id", "semi")
        .join(sessions.selectExpr("id AS session_id", "parse_time"), "session_id")
        .groupBy("profile_id")
        .agg(
            F.count("*").alias("snapshots"),
            F.max(F.when(F.col("parse_time").isNotNull(), order)).alias("latest"),
        )
    )
    found = F.col("profile_id").isNotNull()
    described = chosen.filter(found).join(visits, "profile_id", "left")
    return described.unionByName(
        chosen.filter(~found), allowMissingColumns=True
    ).select(
        "account_id",
        found.alias("found"),
        "profile_id",
        *_PROFILE_COLUMNS,
        F.when(found, zero_if_null("snapshots")).alias("snapshots"),
        F.col("latest.session_id").alias("last_session_id"),
        "latest.total_value",
    )
