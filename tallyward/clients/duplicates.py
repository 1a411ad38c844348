"""Duplicate client detection, conflict reporting and entity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.domain import null_if_placeholder_birth_date
from tallyward.functions.text import join_matching_names, null_if_empty
from tallyward.operators.graph import connected_components
from tallyward.operators.ordering import top_row_per_key
from tallyward.operators.similarity import pairs_within_two_edits
from tallyward.operators.skew import lookup_join
from tallyward.plans.staging import CLIENT_DETAILS, client_dedupe_order
from tallyward.sources.scratch import materialize


def _valid_postal_code() -> Column:
    return F.when(F.col("postal_code_valid"), F.col("postal_code"))


def record_conflicts(cleaned_df: DataFrame) -> DataFrame:
    """For each duplicated ID, list the conflicting columns and those null in the surviving record but set in another."""
    distinct_records = (
        cleaned_df.dropna(subset="client_id")
        .groupBy("client_id", *CLIENT_DETAILS, "postal_code_valid")
        .count()
    )
    clients = top_row_per_key(
        distinct_records,
        ["client_id"],
        CLIENT_DETAILS,
        client_dedupe_order(),
        F.sum("count").alias("record_count"),
        F.count("*").alias("distinct_records"),
        F.struct(*[F.min(column).alias(column) for column in CLIENT_DETAILS]).alias(
            "least"
        ),
        F.struct(*[F.max(column).alias(column) for column in CLIENT_DETAILS]).alias(
            "greatest"
        ),
    )
    min_values = F.col("least")
    max_values = F.col("greatest")
    conflict_flags = {
        column: min_values[column] != max_values[column] for column in CLIENT_DETAILS
    }
    lost_value_flags = {
        column: F.col(column).isNull() & min_values[column].isNotNull()
        for column in CLIENT_DETAILS
    }
    return clients.filter(F.col("record_count") > 1).select(
        "client_id",
        "record_count",
        "distinct_records",
        join_matching_names(conflict_flags).alias("conflicting_columns"),
        join_matching_names(lost_value_flags).alias("lost_columns"),
    )


def near_duplicates(clients: DataFrame) -> DataFrame:
    """Return ID pairs with the same birth date and province whose names are within an edit distance of two."""
    normalized_df = materialize(
        clients.select(
            null_if_empty("client_id").alias("client_id"),
            F.lower(
                F.concat(
                    null_if_empty("first_name"), F.lit(" "), null_if_empty("last_name")
                )
            ).alias("name"),
            null_if_placeholder_birth_date("date_of_birth").alias("born"),
            F.upper(null_if_empty("province")).alias("province"),
            "email",
            _valid_postal_code().alias("postal_code"),
        )
    )
    pairs = pairs_within_two_edits(
        normalized_df, "client_id", "name", ["born", "province"]
    )
    for side in "ab":
        contacts = normalized_df.select(
            "client_id", F.struct("email", "postal_code")
        ).toDF(f"client_id_{side}", side)
        pairs = pairs.join(contacts, f"client_id_{side}")

    def build_match_flag(column: str) -> Column:
        return F.coalesce(F.col("a")[column] == F.col("b")[column], F.lit(False)).alias(
            f"same_{column}"
        )

    return pairs.select(
        "client_id_a",
        "client_id_b",
        F.col("distance").alias("name_distance"),
        build_match_flag("email"),
        build_match_flag("postal_code"),
    )


def identity_clusters(clients: DataFrame) -> DataFrame:
    """Transitively cluster IDs that share a birth date and either an email or a postal code and last name.

    IDs that share a match key are linked to the smallest of them rather than pairwise, so the number of
    edges stays below twice the number of clients.
    """
    birth_date = null_if_placeholder_birth_date("date_of_birth")
    address_key = F.concat(_valid_postal_code(), F.lower(null_if_empty("last_name")))
    normalized_df = materialize(
        clients.dropna(subset="client_id").select(
            "client_id", birth_date.alias("born"), "email", address_key.alias("address")
        )
    )
    contacts = F.posexplode(F.array("email", "address")).alias("kind", "detail")
    match_keys = normalized_df.select("client_id", "born", contacts).dropna()
    shared_keys = (
        match_keys.groupBy("born", "kind", "detail")
        .agg(F.min("client_id").alias("first_id"), F.count("*").alias("ids"))
        .filter(F.col("ids") > 1)
    )
    edges = lookup_join(match_keys, shared_keys, ["born", "kind", "detail"], "inner")
    members = connected_components(edges, "client_id", "first_id").toDF(
        "client_id", "cluster_id"
    )

    cluster_sizes = members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered_df = normalized_df.join(members, "client_id", "left").select(
        "client_id", F.coalesce("cluster_id", "client_id").alias("cluster_id")
    )
    return lookup_join(
        clustered_df, cluster_sizes, ["cluster_id"], keys_from=members
    ).select(
        "client_id",
        "cluster_id",
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
