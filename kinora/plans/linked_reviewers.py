"""Reviewer accounts that may be one person's: linked by the IP address and phone number of their logs.

Accounts that share both are each linked to the smallest of them only, which
connects them as well as all pairs would, however many share one address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.operators.components import connected_components
from kinora.plans.inputs import well_formed_logs
from kinora.session import stored
from kinora.sources import feeds


def linked_reviewers(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """``cid, group_id, accounts``: each account with the smallest one it is linked to, directly or through others.

    ``accounts`` is the size of its group, 1 for an account without links.
    Accounts without a log that has both an address and a number don't occur.
    """
    contacts = logs.where("id_review IS NOT NULL AND ip IS NOT NULL AND phone_number IS NOT NULL")
    written = reviews.where("id_review IS NOT NULL AND cid IS NOT NULL").select("id_review", "cid").distinct()
    used = contacts.select("id_review", "ip", "phone_number").distinct().join(written, "id_review")
    used = stored(used.select("cid", "ip", "phone_number").distinct(), "reviewer-contacts")
    least = used.groupBy("ip", "phone_number").agg(F.min("cid").alias("b"))
    links = used.join(least, ["ip", "phone_number"]).select(F.col("cid").alias("a"), "b")
    groups = connected_components(links).withColumnsRenamed({"node": "cid", "component": "group_id"})
    grouped = stored(
        used.select("cid").distinct().join(groups, "cid", "left").select("cid", F.coalesce("group_id", "cid").alias("group_id")),
        "reviewer-groups",
    )
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("accounts"))
    return grouped.join(sizes, "group_id").select("cid", "group_id", "accounts")


def linked_reviewers_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linked_reviewers(well_formed_logs(spark, tables_dir), feeds.read_review_rows(spark, tables_dir))
