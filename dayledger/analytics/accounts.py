"""Detect accounts with duplicate data, which would be double-counted in population metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dayledger.execution import materialize
from dayledger.operators.components import connected_components
from dayledger.operators.joins import salted_left_join, shuffled


def find_linked_accounts(files: DataFrame, min_line_feeds: int = 5) -> DataFrame:
    """Assign each uploader to a connected component of accounts linked by identical files.

    Files with fewer than ``min_line_feeds`` line feeds, such as header-only files, create no edges.
    The group id is the smallest account id in the component. Accounts that share a file are linked
    to the smallest id among them rather than pairwise, so a widely shared file adds only one edge
    per account.
    """
    uploads = materialize(
        files.where(F.regexp_count("content", F.lit("\n")) >= min_line_feeds)
        .select(
            F.unhex(F.sha2("content", 256)).alias("digest"),
            F.col("person_id").alias("a"),
        )
        .distinct(),
        "uploads",
    )
    min_account_by_digest = uploads.groupBy("digest").agg(F.min("a").alias("b"))
    edges = salted_left_join(uploads, min_account_by_digest, ["digest"], spread_by="a")
    members = connected_components(edges).toDF("person_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    accounts = (
        files.select("person_id")
        .distinct()
        .join(shuffled(members), "person_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "person_id"))
    )
    return salted_left_join(
        accounts, group_sizes, ["group_id"], spread_by="person_id"
    ).selectExpr("person_id", "group_id", "coalesce(group_size, 1) AS group_size")
