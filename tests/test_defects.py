"""Tests for injecting defects into arbitrary tables and detecting them in data with pre-existing failures."""

from __future__ import annotations

from tallyward import crosscheck
from tallyward.defects import queries
from tallyward.defects.catalogue import CHECK_FOR_DEFECT
from tallyward.defects.injection import Defect, inject_defects, negated, upper_cased
from tallyward.session import create_local_dataframe
from tallyward.sources.inputs import read_input
from tests.comparison import assert_rows, connect, fetch, to_tuples
from tests.sample_data import write_tables

STATEMENTS = crosscheck.load_statements()


def test_defect_applies_to_all_rows_for_a_key_and_propagates_to_duplicates(spark):
    rows = [
        ("K1", "12.0", "a"),
        (" K1 ", "many", "b"),
        ("", "1", "c"),
        (None, "1", "d"),
    ]
    defects = [
        Defect("sign", 5, "amount", negated),
        Defect("twin", 5, "note", upper_cased, on_copy=True),
    ]
    corrupted_df, manifest_df = inject_defects(
        create_local_dataframe(spark, rows, "id string, amount string, note string"),
        "id",
        defects,
    )
    originals = [("K1", "-12", "a"), *rows[1:]]
    duplicates = [("K1", "-12", "A"), (" K1 ", "many", "B")]
    assert_rows(corrupted_df, originals + duplicates)
    assert_rows(manifest_df, [("sign", "K1", 1), ("twin", "K1", 1)])


def test_defect_drill_distinguishes_injected_from_preexisting_failures(spark, odd_data):
    conn = connect(odd_data)

    def fetch_failures() -> list[tuple]:
        return to_tuples(fetch(conn, STATEMENTS["standard_failures"]))

    manifest = to_tuples(fetch(conn, STATEMENTS["export_seeded_defects"]))
    failures_before = fetch_failures()
    for entity in ("client", "holding"):
        conn.execute(
            f"CREATE TABLE broken_{entity}s AS {STATEMENTS[f'inject_{entity}_defects']}"
        )
    for entity in ("client", "holding"):
        conn.execute(f"CREATE OR REPLACE VIEW raw_{entity}s AS FROM broken_{entity}s")
    failures_after = fetch_failures()

    expected = []
    for defect, check in CHECK_FOR_DEFECT.items():
        injected = {key for name, key, _ in manifest if name == defect}
        preexisting, detected = (
            {key for name, _, key in rows if name == check} - {None}
            for rows in (failures_before, failures_after)
        )
        groups = (
            injected,
            injected & detected,
            injected - detected,
            (detected - injected) & preexisting,
            detected - injected - preexisting,
        )
        expected.append((defect, check, *map(len, groups)))
    assert_rows(queries.defect_drill(spark, odd_data), expected)
    assert_rows(queries.defect_manifest(spark, odd_data), manifest)


def test_injected_orphan_ids_do_not_collide_with_100k_client_ids(spark, tmp_path):
    tables = {
        "raw_clients": [(f"C{number:05}", *[None] * 7) for number in range(1, 100_001)],
        "raw_holdings": [(f"H{number}", "C00001", *[None] * 5) for number in range(40)],
    }
    data_dir = write_tables(tmp_path, tables)
    clients_df = read_input(spark, data_dir, "raw_clients")
    assert (
        queries.inject_orphans(spark, data_dir)
        .join(clients_df, "client_id", "left_anti")
        .count()
        == 15
    )
