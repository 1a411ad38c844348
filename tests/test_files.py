"""Tests for CSV exports, file deliveries and FX feed responses. All malformed inputs are synthetic."""

from __future__ import annotations

import csv
import json
import random
from datetime import timedelta
from pathlib import Path

import pytest

from tallyward.plans import landing
from tallyward.session import JOB_ERRORS, create_local_dataframe
from tallyward.sources import deliveries, feed, queries
from tallyward.sources.files import read_csv, write_csv
from tallyward.sources.inputs import RAW_COLUMNS
from tests import brute_force
from tests.comparison import assert_rows, assert_same_tuples
from tests.sample_data import START, answer, to_csv_text, make_dirty_tables
from tests.support import make_input_table, settings, count_shuffled_rows, stages_run

EDGE_CASE_VALUES = [
    *[
        "  padded ",
        " ",
        "007",
        "N/A",
        "NULL",
        "#hash",
        "a",
        "Σοφία",
        "\ttab",
        "x" * 5_000,
    ],
    *["a,b", '"', '""', 'say "hi"', "ends\\", '\\"', '",', '"\n"'],
    *["two\nlines", "\n", "gap\n\nbetween", "dos\r\nlines", "lone\rreturn", "\r"],
]
EDGE_CASE_ROWS = [
    *[(value, value) for value in EDGE_CASE_VALUES],
    ("a", "b"),
    (None, None),
    (None, None),
]
SINGLE_LINE_ROWS = [
    row for row in EDGE_CASE_ROWS if not {"\r", "\n"} & set(row[0] or "")
]
FILES = make_dirty_tables()["csv_files"]


@pytest.fixture(params=["whole", "in splits"])
def either_reader(request, spark):
    small_split_conf = {"spark.sql.files.maxPartitionBytes": "97"}
    with settings(spark, small_split_conf if request.param == "in splits" else {}):
        yield


def payloads(spark, *responses: tuple[int | None, str | None]):
    rows = [
        (index, START + timedelta(hours=index), *response)
        for index, response in enumerate(responses)
    ]
    return make_input_table(spark, "fx_payloads", rows)


def read_exported_records(path: str) -> list[list[str]]:
    records = []
    for part_file in sorted(Path(path).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            records += list(csv.reader(file))[1:]
    return records


def test_csv_round_trip_preserves_values(spark, tmp_path, either_reader):
    df = create_local_dataframe(
        spark, [*EDGE_CASE_ROWS, ("", "empty")], "a string, b string"
    ).repartition(3)
    assert_rows(
        read_csv(spark, write_csv(df, str(tmp_path), "t")),
        [*EDGE_CASE_ROWS, (None, "empty")],
    )


def test_export_is_readable_by_stdlib_csv_reader(spark, tmp_path):
    path = write_csv(
        create_local_dataframe(spark, EDGE_CASE_ROWS, "a string, b string"),
        str(tmp_path),
        "t",
    )
    assert_same_tuples(
        [[value or None for value in record] for record in read_exported_records(path)],
        EDGE_CASE_ROWS,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "records", [EDGE_CASE_ROWS, SINGLE_LINE_ROWS], ids=["line breaks", "none"]
)
def test_externally_written_csv_is_read_unchanged(
    spark, tmp_path, either_reader, line_end, records
):
    (tmp_path / "t.csv").write_bytes(
        to_csv_text(["a", "b"], records, line_end).encode("utf-8-sig")
    )
    df = read_csv(spark, str(tmp_path / "t.csv"))
    assert df.columns == ["a", "b"]
    assert_rows(df, records)


@pytest.mark.parametrize("rows", [[], [(None,), ("x",)]])
def test_single_column_round_trip_preserves_nulls(spark, tmp_path, either_reader, rows):
    assert_rows(
        read_csv(
            spark,
            write_csv(
                create_local_dataframe(spark, rows, "a string"), str(tmp_path), "t"
            ),
        ),
        rows,
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("pieces", "fault"),
    [
        (["a,b\n1,2,3\n"], "0.csv has a record of 3 fields"),
        (["a,b\n1\n"], "0.csv has a record of 1 fields"),
        (["a,b\n   \n1,2\n"], "0.csv has a record of 1 fields"),
        (["a,b\n1,2\n", "b,a\n2,1\n"], "does not begin with the header"),
        (['a,b\n1,"x"y\n'], "0.csv has text after a closing quote"),
        (['a,b\n1,"x\n' + "2,y\n" * 50], "0.csv has an unclosed quote"),
    ],
)
def test_malformed_csv_raises_instead_of_misaligning_columns(
    spark, tmp_path, either_reader, line_end, pieces, fault
):
    for index, text in enumerate(pieces):
        (tmp_path / f"{index}.csv").write_text(text, newline=line_end)
    with pytest.raises(JOB_ERRORS, match=fault):
        read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("strays", [1, 2])
def test_quote_inside_unquoted_field_is_literal(
    spark, tmp_path, either_reader, line_end, strays
):
    lines = ["", "a,b", *['1,O"Neil', *["2,plain"] * 20] * strays, '3,"two\nlines"', ""]
    (tmp_path / "t.csv").write_bytes(line_end.join(lines).encode())
    expected = [("1", 'O"Neil'), *[("2", "plain")] * 20] * strays + [
        ("3", "two\nlines")
    ]
    assert_rows(read_csv(spark, str(tmp_path / "t.csv")), expected)


@pytest.mark.parametrize(
    ("sep", "split_bytes"), [(",", 23), ("\t", 61), ("|", 150), ("^", 10**6)]
)
def test_random_records_are_parsed_across_split_boundaries(
    spark, tmp_path, sep, split_bytes
):
    rng = random.Random(split_bytes)
    tokens = ['"', '"', "\n", "\n", "\r\n", sep, "x", " "]
    rows = [
        ["".join(rng.choices(tokens, k=rng.choice([0, 1, 2, 4, 40]))) for _ in "abc"]
        for _ in range(40)
    ]
    with (tmp_path / "t.csv").open("w", newline="") as file:
        csv.writer(file, delimiter=sep).writerows(["abc", *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        assert_rows(
            read_csv(spark, str(tmp_path), sep=sep),
            [[value or None for value in row] for row in rows],
        )


def test_quoted_line_break_shuffles_only_its_own_split(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "a,b\n" + '1,"x,y"\n' * 10_000 + '2,"two\nlines"\n' + "3,z\n" * 10_000
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        df = read_csv(spark, str(tmp_path))
        assert len(df.collect()) == 20_001
    assert count_shuffled_rows(df) < 2_500


def test_split_with_complete_multiline_records_is_shuffled_once(spark, tmp_path):
    records = [
        (str(record_id), "two\nlines" if record_id % 10 == 0 else "one")
        for record_id in range(100)
    ]
    path = tmp_path / "notes.csv"
    path.write_text(
        "id,note\n" + "".join(f'{record_id},"{note}"\n' for record_id, note in records)
    )
    df = read_csv(spark, str(path))
    assert sorted(map(tuple, df.collect())) == sorted(records)
    assert count_shuffled_rows(df) == 110


def test_large_file_shuffles_only_multiline_records(spark, tmp_path, large_routes):
    (tmp_path / "t.csv").write_text(
        "a,b\n" + '1,"x,y"\n' * 5_000 + '2,"a\nb\nc"\n' + "3,z\n" * 5_000
    )
    df = read_csv(spark, str(tmp_path))
    assert sorted(df.collect()) == [
        *[("1", "x,y")] * 5_000,
        ("2", "a\nb\nc"),
        *[("3", "z")] * 5_000,
    ]
    assert count_shuffled_rows(df) < 100


@pytest.mark.parametrize("split_bytes", [61, 700, 1 << 20])
def test_large_file_records_are_independent_of_split_size(
    spark, tmp_path, large_routes, split_bytes
):
    rng = random.Random(split_bytes)
    values = [
        *["plain"] * 20,
        "\n".join(["long"] * 40),
        *[value for value in EDGE_CASE_VALUES if len(value) < 50],
    ]
    rows = [rng.choices(values, k=2) for _ in range(200)]
    with (tmp_path / "t.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(["ab", *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        assert_rows(read_csv(spark, str(tmp_path)), rows)


def test_malformed_file_aborts_landing_and_preserves_remaining_tables(
    warehouse, tmp_path
):
    def write_and_land(**contents: str) -> dict[str, int]:
        for name, text in contents.items():
            (tmp_path / f"{name}.csv").write_text(text)
        return landing.land_folder(warehouse, str(tmp_path), {"b": ";"})

    write_and_land(a="x,y\nold,1\n", b="x;y\nold;1\n", c="x,y\nold,1\n")
    with pytest.raises(
        landing.LandingError, match="b.csv has a record of 3 fields"
    ) as exc_info:
        write_and_land(a="x,y\nnew,2\n", b="x;y\nnew;2;3\n", c="x,y\nnew,2\n")
    assert exc_info.value.landed == {"raw.a": 1}
    assert [warehouse.read(f"raw.{name}").first().x for name in "abc"] == [
        "new",
        "old",
        "old",
    ]
    write_and_land(b="x;y\nnew;2,3\n")
    assert [warehouse.read(f"raw.{name}").first().y for name in "abc"] == [
        "2",
        "2,3",
        "2",
    ]


@pytest.mark.parametrize("sep", [",", "§"])
def test_landing_writes_nothing_for_malformed_or_subsequent_files(
    spark, warehouse, tmp_path, sep
):
    valid_csv = "x,y\n" + "1,2\n" * 100
    for name, text in {
        "a": valid_csv,
        "b": valid_csv + "1,2,3\n",
        "c": valid_csv,
    }.items():
        (tmp_path / f"{name}.csv").write_text(text.replace(",", sep), encoding="utf-8")
    with stages_run(spark) as stages, pytest.raises(
        landing.LandingError, match="b.csv has a record of 3 fields"
    ):
        landing.land_folder(warehouse, str(tmp_path), sep)
    assert sum(stage.outputRecords() for stage in stages) == 100


def test_part_files_may_format_the_same_header_differently(
    spark, tmp_path, either_reader
):
    for index, text in enumerate(
        ["a,b\n1,2\na,b\n", '\n"a","b"\na,b\n', "a,b\r\n3,é\r\n", "a,b\n", ""]
    ):
        (tmp_path / f"{index}.csv").write_bytes(text.encode())
    assert_rows(
        read_csv(spark, str(tmp_path)), [("1", "2"), ("a", "b"), ("a", "b"), ("3", "é")]
    )


def test_landing_loads_only_csv_files_and_overwrites_tables(warehouse, tmp_path):
    (tmp_path / "notes.txt").write_text("a\n1\n")
    (tmp_path / "fee-rates.csv").write_text("code,rate\n1,2\n3,4\n")
    landing.land_folder(warehouse, str(tmp_path))
    (tmp_path / "fee-rates.csv").write_text("code,rate\n007, 1.50\n")
    assert landing.land_folder(warehouse, str(tmp_path)) == {"raw.fee_rates": 1}
    assert_rows(warehouse.read("raw.fee_rates"), [("007", " 1.50")])


def test_landing_without_csv_files_raises(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        landing.land_folder(warehouse, str(tmp_path))


def test_accepted_records_match_stdlib_csv_reader(spark):
    columns = RAW_COLUMNS["clients"]
    expected = [
        (file_id, *record)
        for file_id, _, _, text in FILES
        for record in brute_force.get_valid_records(text, columns)
    ]
    assert_rows(
        deliveries.accepted_records(
            make_input_table(spark, "csv_files", FILES), columns
        ),
        expected,
    )


def test_csv_text_scan_reads_only_client_files(spark, odd_data):
    contents = {
        file_id: text for file_id, name, _, text in FILES if name == "clients.csv"
    }
    expected = [
        (file_id, *row)
        for file_id, text in contents.items()
        for row in brute_force.get_valid_records(text, RAW_COLUMNS["clients"])
    ]
    assert_rows(queries.csv_text_scan(spark, odd_data), expected)


def test_rejected_records_include_rejection_reason(spark):
    contents = ["a,b\n1,2\n\n3\n4,5,6", 'a,b\n"1,2', "", None, "a,b\n"]
    files_df = make_input_table(
        spark,
        "csv_files",
        [(file_id, "x.csv", START, text) for file_id, text in enumerate(contents)],
    )
    unreadable_files = [
        (file_id, None, "unreadable_file", None) for file_id in (1, 2, 3)
    ]
    malformed_records = [
        (0, 2, "wrong_field_count", "3"),
        (0, 3, "wrong_field_count", "4,5,6"),
    ]
    assert_rows(
        deliveries.rejected_records(files_df), unreadable_files + malformed_records
    )


def test_delivery_audit_matches_stdlib_csv_reader(spark, odd_data, either_route):
    expected = []
    for file_id, name, _, text in FILES:
        duplicate_ids = [
            other_id
            for other_id, other_name, _, other_text in FILES
            if (other_name, other_text) == (name, text)
        ]
        earlier_ids = [
            other_id
            for other_id in duplicate_ids
            if other_id < file_id and text is not None
        ]
        audit_fields = (False, None, None, None, None)
        if records := brute_force.parse_csv_records(text):
            header, expected_columns = records.pop(0), set(
                RAW_COLUMNS.get(name.removesuffix(".csv"), ())
            )
            valid_count = sum(len(record) == len(header) for record in records)
            schema_drift = (
                ",".join(sorted(names))
                for names in (
                    expected_columns - set(header),
                    set(header) - expected_columns - {""},
                )
            )
            audit_fields = (
                True,
                valid_count,
                len(records) - valid_count,
                *schema_drift,
            )
        expected.append((file_id, name, *audit_fields, min(earlier_ids, default=None)))
    assert_rows(queries.csv_delivery_audit(spark, odd_data), expected)


def test_malformed_observation_does_not_affect_other_observations(spark):
    observations = [
        {"d": "2026-01-05", "FXEURCAD": {"v": "1.5"}},
        "text",
        {"d": "2026-01-06", "fxeurcad": {"v": "1.5"}},
        {"d": "2026-01-07", "FXEURCAD": {"v": True}},
        {"d": "2026-01-08", "FXEURCAD": {"v": [1.5]}},
        {"d": "2026-01-09", "FXEURCAD": 1.5},
        {"d": " soon", "FXEURCAD": {"v": 2}},
        {"D": "2026-01-10", "FXEURCAD": {"v": 1e-7}},
    ]
    rates_df = feed.flatten(
        payloads(spark, (200, json.dumps({"observations": observations}))),
        "FXEURCAD",
        "rate",
    )
    expected = [(1, "2026-01-05", 1.5), (7, " soon", 2.0), (8, None, 1e-7)]
    assert_rows(rates_df.select("entry_no", "rate_date", "rate"), expected)


def test_invalid_responses_yield_no_rates_and_are_rejected(spark):
    valid_body = answer(("2026-01-05", "1.3"))
    bodies = [
        None,
        "<html>",
        valid_body[:-1],
        valid_body + "}",
        valid_body + " {}",
        f"[{valid_body}]",
        '{"observations": 1}',
    ]
    bodies += [
        valid_body + suffix
        for suffix in (',"x":1', ',"complete":true}<html>', ',"x"', ',"x"]<html>', "]")
    ]
    payloads_df = payloads(
        spark,
        (None, None),
        (503, valid_body),
        *[(200, body) for body in bodies],
        (200, answer()),
    )
    assert feed.flatten(payloads_df).isEmpty()
    reasons = ["no_answer", "http_error", *["unexpected_body"] * len(bodies)]
    assert_rows(
        feed.get_rejected_payloads(payloads_df).select("payload_id", "reason"),
        enumerate(reasons),
    )


def test_duplicate_json_keys_do_not_drop_rates(spark):
    body = '{"request":{"a":1,"a":2},"observations":[{"d":"2026-01-05","x":1,"x":2,"FXUSDCAD":{"v":"1.3"}}]}'
    assert_rows(
        feed.flatten(payloads(spark, (200, body))).select("rate_date", "usd_cad"),
        [("2026-01-05", 1.3)],
    )


@pytest.mark.parametrize("later_failures", [1, 50])
def test_rate_file_uses_latest_valid_response_and_is_sorted_by_date(
    spark, tmp_path, later_failures
):
    old_body = answer(("2026-01-02", "1.1"))
    new_body = answer(("2026-01-06", "1.4"), ("2026-01-05", "1.3"))
    payloads_df = payloads(
        spark, (200, old_body), (200, new_body), *[(200, "<html>")] * later_failures
    )
    rate_file = landing.refresh_rate_file(payloads_df, str(tmp_path))
    assert (
        rate_file.payload_id,
        rate_file.row_count,
        rate_file.first_date,
        rate_file.last_date,
    ) == (1, 2, "2026-01-05", "2026-01-06")
    assert read_exported_records(rate_file.path) == [
        ["2026-01-05", "1.3"],
        ["2026-01-06", "1.4"],
    ]


def test_rate_file_falls_back_to_cache_without_valid_response(spark, tmp_path):
    failed_payloads_df = payloads(spark, (503, None))
    with pytest.raises(FileNotFoundError):
        landing.refresh_rate_file(failed_payloads_df, str(tmp_path))
    (tmp_path / "fx_usdcad.csv").write_text("rate_date,usd_cad\n2026-01-02,1.25\n")
    rate_file = landing.refresh_rate_file(failed_payloads_df, str(tmp_path))
    assert rate_file.from_cache
    assert_rows(read_csv(spark, rate_file.path), [("2026-01-02", "1.25")])
