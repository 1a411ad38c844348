"""Tests for duplicate client detection. All people and addresses are synthetic."""

from __future__ import annotations

from datetime import date
from itertools import combinations

from tallyward.clients import duplicates, queries
from tallyward.plans import core, staging
from tallyward.plans.models import LazyModels
from tests.brute_force import edit_distance
from tests.comparison import assert_rows
from tests.support import make_input_table


def test_near_duplicates_match_brute_force_comparison(spark, odd_data, either_route):
    clients = [
        client
        for client in LazyModels(spark, odd_data).dim_client.collect()
        if all([client.client_id, client.first_name, client.last_name, client.province])
        and client.date_of_birth not in (None, date(1900, 1, 1))
    ]
    expected = []
    for a, b in combinations(sorted(clients), 2):
        distance = edit_distance(
            *[f"{client.first_name} {client.last_name}".lower() for client in (a, b)]
        )
        if (
            distance <= 2
            and a.date_of_birth == b.date_of_birth
            and a.province.upper() == b.province.upper()
        ):
            same_email = a.email is not None and a.email == b.email
            same_postal_code = a.postal_code_valid and a.postal_code == b.postal_code
            expected.append(
                (a.client_id, b.client_id, distance, same_email, same_postal_code)
            )
    assert {pair[2] for pair in expected} == {0, 1, 2}
    assert_rows(queries.client_near_duplicates(spark, odd_data), expected)


def test_empty_input_has_no_near_duplicates(spark, empty_data):
    assert queries.client_near_duplicates(spark, empty_data).isEmpty()


def test_identity_clusters_link_transitively_by_email_and_address_without_merging_households(
    spark,
):
    raw_rows = [
        ("C1", "Ina", "Moss", "old@example.com", "H2X 3Y7", "QC", "1980-05-06", "A1"),
        ("C2", "Ina", "Reed", "old@example.com", "K1A 0B1", "ON", "1980-05-06", "A1"),
        ("C3", "I.", "REED", "new@example.com", "K1A 0B1", "ON", "1980-05-06", "A1"),
        ("C4", "Tom", "Reed", "new@example.com", "K1A 0B1", "ON", "1979-01-02", "A1"),
        ("C5", "Al", "Oak", "none@example.com", None, "ON", "1900-01-01", "A1"),
        ("C6", "Bo", "Yew", "none@example.com", None, "ON", "1900-01-01", "A1"),
    ]
    clients_df = core.deduplicate_clients(
        staging.clean_clients(make_input_table(spark, "raw_clients", raw_rows))
    )
    singleton_clusters = [(client_id, client_id, 1) for client_id in ("C4", "C5", "C6")]
    assert_rows(
        duplicates.identity_clusters(clients_df),
        [("C1", "C1", 3), ("C2", "C1", 3), ("C3", "C1", 3), *singleton_clusters],
    )
