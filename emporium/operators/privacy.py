"""Erasing the personal data of users who closed their account.

Orders, payments and user ids stay, so no report changes; only what tells who a user is goes.
Erasing twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import json as J

PROFILE_TOPIC = "users_events"
#: What stands in the place of personal data; NULL for the rest.
ERASED = {"email": "unknown@example.com", "full_name": "Unknown User", "city": None, "country": None, "signup_ts": None}


def closed_accounts(silver_users: DataFrame, users_clean: DataFrame) -> DataFrame:
    """The ids of users whose current profile is inactive: the one from bronze or, without it, the stored one."""
    current = silver_users.select("user_id", "is_active")
    stored = users_clean.select("user_id", "is_active").join(current.select("user_id"), "user_id", "left_anti")
    return current.unionByName(stored).where("user_id IS NOT NULL AND NOT is_active").select("user_id").distinct()


def mark_erased(rows: DataFrame, closed: DataFrame) -> DataFrame:
    """``rows`` with ``erased``: whether their user closed the account."""
    marks = closed.withColumn("erased", F.lit(True))
    return rows.join(marks, "user_id", "left").select(*rows.columns, F.coalesce("erased", F.lit(False)).alias("erased"))


def erase_profiles(profiles: DataFrame, closed: DataFrame) -> DataFrame:
    """A table of users with the personal columns of closed accounts erased."""
    kinds = dict(profiles.dtypes)
    return mark_erased(profiles, closed).withColumns({
        c: F.when(F.col("erased"), F.lit(value).cast(kinds[c])).otherwise(F.col(c)) for c, value in ERASED.items()
    }).drop("erased")


def erase_events(bronze: DataFrame, closed: DataFrame) -> DataFrame:
    """Bronze with the profile events of closed accounts erased, in every version; other rows pass as they are.

    An erased payload keeps the declared fields that aren't personal.  Fields that no contract
    declares may hold anything and are dropped.
    """
    is_profile = F.col("topic_name").eqNullSafe(PROFILE_TOPIC)
    v = J.parse(F.col("payload"))
    profiles = mark_erased(bronze.where(is_profile).withColumn("user_id", J.text(v, "user_id")), closed)
    kept = [J.text(v, c).alias(c) for c in ("event_id", "event_timestamp", "schema_version", "user_id")]
    payload = F.to_json(F.struct(*kept, *[F.lit(x).alias(c) for c, x in ERASED.items() if x is not None],
                                 J.get(v, "is_active", "boolean").alias("is_active")))
    erased = profiles.withColumn("payload", F.when(F.col("erased"), payload).otherwise(F.col("payload")))
    return bronze.where(~is_profile).unionByName(erased.select(*bronze.columns))
