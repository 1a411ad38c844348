"""Small input tables for tests. All people, addresses and corrupted values are synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyward.sources.inputs import RAW_COLUMNS, SCHEMAS

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
DAYS = [date(2026, 1, 1) + timedelta(days=offset) for offset in range(70)]
WEEKDAYS = [day for day in DAYS if day.weekday() < 5]
TICKERS = {"ELM.TO": "CAD", "FIR.TO": "CAD", "OAK": "USD", "YEW": "USD"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DIRTY_NUMBERS = (
    "NaN",
    "inf",
    "-Infinity",
    "0",
    "-0",
    "-3",
    "12.5",
    "1e2",
    "1,200",
    "$5.00",
    "1.5d",
)
_DIRTY_DATES = (
    "2026/1/5",
    "2026-02-30",
    "2026",
    "05-01-2026",
    "2026-01-06T09:30",
    "2025-12-01",
    "2026-06-01",
)


def write_rows(path: Path, table: str, rows: Sequence[Sequence]) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    fields = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every input table to ``output_dir``. Tables missing from ``tables`` are written empty."""
    for table in SCHEMAS:
        write_rows(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def to_csv_text(
    header: Sequence[str], rows: Sequence[Sequence], line_terminator: str = "\n"
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows([header, *rows])
    return buffer.getvalue()


def write_exports(output_dir: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write the five raw tables as plain CSV files."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in RAW_COLUMNS.items():
        (output_dir / f"{name}.csv").write_text(
            to_csv_text(columns, tables[f"raw_{name}"]), encoding="utf-8"
        )
    return str(output_dir)


def answer(*rates: tuple[object, object]) -> str:
    """Build an FX feed JSON response body from (date, USD/CAD rate) pairs."""
    return json.dumps(
        {"observations": [{"d": day, "FXUSDCAD": {"v": rate}} for day, rate in rates]}
    )


def make_clean_tables(num_clients: int = 600) -> dict[str, list[tuple]]:
    """Build raw tables that pass every standard data quality check."""
    client_ids = [f"C{i:05}" for i in range(num_clients)]
    positions = [
        (client_id, ticker)
        for i, client_id in enumerate(client_ids)
        for ticker in list(TICKERS)[: 1 + i % 4]
    ]
    return {
        "raw_advisors": [(f"A{i}", f"Advisor {i}", "Harbour") for i in range(5)],
        "raw_clients": [
            (
                client_id,
                "Ina",
                f"Moss{n}",
                f"{client_id}@example.com",
                "K1A 0B1",
                "ON",
                str(date(1970, 1, 1) + timedelta(n)),
            )
            + (f"A{n % 5}",)
            for n, client_id in enumerate(client_ids)
        ],
        "raw_holdings": [
            (
                f"H{n:06}",
                client_id,
                ticker,
                str(1 + n),
                str(48 * (1 + n)),
                TICKERS[ticker],
                str(WEEKDAYS[n % 3]),
            )
            for n, (client_id, ticker) in enumerate(positions)
        ],
        "raw_prices": [
            (str(day), ticker, "50", currency)
            for day in WEEKDAYS
            for ticker, currency in TICKERS.items()
        ],
        "raw_fx_usdcad": [(str(day), "1.25") for day in WEEKDAYS],
    }


def make_dirty_tables() -> dict[str, list[tuple]]:
    """Build all input tables with nulls, extra whitespace, malformed values, duplicates and skewed keys."""
    rng = random.Random(7)
    clients = _generate_clients(rng, 150)
    holdings = _generate_holdings(rng, 500)
    advisors = [
        (f"A{i % 5}", "Ada Quill", rng.choice(["North", "NORTH", "Quay"]))
        for i in range(8)
    ]
    rates = [
        (str(day), f"{rng.uniform(1.3, 1.4):.4f}")
        for day in WEEKDAYS[:15] + WEEKDAYS[25:42]
    ]
    defects = (
        "client_email_null",
        "client_duplicate_id",
        "holding_orphan_client",
        "holding_quantity_slip",
    )
    return {
        "raw_advisors": _corrupt_rows(rng, advisors, {}),
        "raw_clients": clients + [clients[0]] * 70,
        "raw_holdings": holdings + [holdings[0]] * 200,
        "raw_prices": _generate_prices(rng)
        + [(str(DAYS[6]), "OAK", "51", "USD")] * 100,
        "raw_fx_usdcad": _corrupt_rows(rng, rates, {1: _DIRTY_NUMBERS})
        + [(str(WEEKDAYS[3]), "NaN"), ("2026-01-02", "13.7")],
        "fx_payloads": _generate_payloads(rng),
        "csv_files": _generate_files(rng),
        "fund_returns": _generate_returns(rng),
        "dq_history": _generate_history(rng),
        "check_configs": [
            (
                "sound.yml",
                "ticker_present",
                "warning",
                "Has one.",
                "SELECT ticker AS failing_key FROM stg_prices",
            ),
            ("sound.yml", "drops", "critical", "A command.", "DROP TABLE dim_client"),
            ("twice.yml", "same", "warning", " ", "SELECT 1"),
            ("twice.yml", "same", "Critical", "Again.", None),
            ("nameless.yml", None, None, None, ""),
            ("nameless.yml", None, "warning", "No name.", "SELECT 1"),
        ],
        "defect_manifest": [
            (defect, row[0])
            for defect in defects
            for row in rng.choices(
                clients if defect.startswith("client") else holdings, k=40
            )
        ],
        "match_reviews": [
            (
                i,
                f"C{rng.randrange(70)}",
                f"C{rng.randrange(70)}",
                rng.choice([True, False, None]),
            )
            for i in range(80)
        ],
    }


def _corrupt_rows(
    draw: random.Random, rows: list[tuple], dirty_values: Mapping[int, Sequence[str]]
) -> list[tuple]:
    """Corrupt about 10% of the values and duplicate 10% of the rows."""

    def maybe_corrupt(column_index: int, value: str) -> str | None:
        variants = (
            None,
            "",
            " ",
            f" {value}\u00a0",
            f"\u3000{value.swapcase()}",
            f"{value}\n",
        )
        return (
            draw.choice([*variants, *dirty_values.get(column_index, ())])
            if draw.random() < 0.1
            else value
        )

    corrupted_rows = [
        tuple(maybe_corrupt(*cell) for cell in enumerate(row)) for row in rows
    ]
    return corrupted_rows + draw.choices(corrupted_rows, k=len(rows) // 10)


def _generate_clients(draw: random.Random, count: int) -> list[tuple]:
    rows = [
        (
            f"C{draw.randrange(80)}",
            draw.choice(
                ["Eve", "EVE", "Eva", "Zoé", "Zoe", "Σοφία", "\U0001d49cl", "\uff21l"]
            ),
            draw.choice(["Moss", "Mosse", 'O"Neil, Jr', "back\\slash"]),
            f"Home{draw.randrange(25)}@Example.com",
            draw.choice(["K1A 0B1", "v8p 1a1", "H2X 3Y7", "K1A0B1"]),
            draw.choice(["ON", "on", "BC"]),
            draw.choice(
                [
                    "1961-09-18",
                    "1961-09-19",
                    "2008-02-29",
                    "1900-01-01",
                    "2026-09-19",
                    "1500-03-01",
                ]
            ),
            f"A{draw.randrange(6)}",
        )
        for _ in range(count)
    ]
    return _corrupt_rows(draw, rows, {6: _DIRTY_DATES})


def _generate_holdings(draw: random.Random, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        ticker = draw.choice(list(TICKERS))
        quantity = draw.randrange(1, 400)
        client_id = "C1" if draw.random() < 0.33 else f"C{draw.randrange(90)}"
        cost = f"{quantity * draw.uniform(40, 60):.2f}"
        day = draw.choice(DAYS[::3])
        rows.append(
            (
                f"H{draw.randrange(1500)}",
                client_id,
                ticker,
                str(quantity),
                cost,
                TICKERS[ticker],
                str(day),
            )
        )
    dirty_quantities = (*_DIRTY_NUMBERS, "2147483647", "2147483648", "-2147483648")
    return _corrupt_rows(
        draw,
        rows,
        {
            2: ["ASH"],
            3: dirty_quantities,
            4: _DIRTY_NUMBERS,
            5: ["CAD", "USD"] * 4,
            6: _DIRTY_DATES,
        },
    )


def _generate_prices(draw: random.Random) -> list[tuple]:
    rows = []
    for ticker, currency in TICKERS.items():
        close = 50.0
        for i, day in enumerate(WEEKDAYS):
            is_stale, has_decimal_error = 5 <= i < 15, i == 42
            close *= 1 if is_stale else math.exp(draw.gauss(0, 0.01))
            rows.append(
                (
                    str(day),
                    ticker,
                    f"{close * (10 if has_decimal_error else 1):.2f}",
                    currency,
                )
            )
    return _corrupt_rows(draw, rows, {0: _DIRTY_DATES, 2: _DIRTY_NUMBERS})


def _generate_payloads(draw: random.Random) -> list[tuple]:
    def generate_quote() -> object:
        return draw.choice(
            [
                *[{"v": "1.35"}] * 8,
                {"v": "1.36"},
                {"v": 1.37},
                {"v": "NaN"},
                {"v": ""},
                {},
                None,
                "1.3",
            ]
        )

    rows, fetched_at = [], START
    for i in range(45):
        observations = [
            {
                "d": draw.choice([*[str(day)] * 9, None, "", "soon", 20260105]),
                "FXUSDCAD": generate_quote(),
                "FXEURCAD": generate_quote(),
            }
            for day in WEEKDAYS[max(0, i - 9) : i]
        ]
        body = json.dumps(
            {"request": {}, "observations": [*observations, 3]},
            indent=draw.choice([None, 1]),
        )
        fetched_at += timedelta(hours=draw.choice([0, 1, 24, 48, 96, 97]))
        malformed_bodies = [
            None,
            "<html>",
            body[:-9],
            body + "}",
            '{"observations": {}}',
            "[]",
        ]
        rows.append(
            (
                i,
                fetched_at,
                draw.choice([*[200] * 9, 503, None]),
                draw.choice([body] * 20 + malformed_bodies),
            )
        )
    return draw.sample(rows, len(rows))


def _generate_files(draw: random.Random) -> list[tuple]:
    files = [("notes.txt", "a,b\n1,2\n")]
    for table, generate_rows in {
        "clients": _generate_clients,
        "holdings": _generate_holdings,
    }.items():
        header, rows = RAW_COLUMNS[table], generate_rows(draw, 40)
        well_formed_csv = to_csv_text(header, rows[:10])
        texts = [
            *[well_formed_csv] * 3,
            "\ufeff" + to_csv_text(header, rows[10:20], "\r\n\r\n"),
            to_csv_text(header[::-1], [row[::-1] for row in rows[20:30]]).removesuffix(
                "\n"
            ),
            to_csv_text(
                [*header[:2], header[1], "", "note, long"],
                [row[:5] for row in rows[30:35]],
            ),
            to_csv_text(
                header,
                [rows[35][1:], rows[36], (*rows[37], "surplus"), [""] * len(header)],
            ),
            to_csv_text(header, []),
            well_formed_csv + 'C1,"cut o',
            "",
            None,
            None,
        ]
        files += [(f"{table}.csv", text) for text in texts]
    return [
        (i, name, START, text)
        for i, (name, text) in enumerate(draw.sample(files, len(files)))
    ]


def _generate_returns(draw: random.Random) -> list[tuple]:
    rows = [
        (
            draw.choice(["F1", "F1", "F2", "f2", None]),
            draw.choice([*DAYS[:30], None]),
            draw.choice([*[draw.gauss(0, 0.01)] * 9, None, math.nan, math.inf]),
            draw.choice([*[10.0] * 9, None]),
            "CAD",
        )
        for _ in range(120)
    ]
    return rows + rows[:30]


def _generate_history(draw: random.Random) -> list[tuple]:
    rows = []
    for _ in range(250):
        run_ts = START + timedelta(hours=11 * draw.randrange(120))
        status = draw.choice(["pass", "fail", "fail", "fail", "error", "FAIL"])
        count = {"pass": 0, "error": None}.get(
            status, draw.choice([4, 5, 6, 7, 90, None])
        )
        check = draw.choice(["holding_valued", "holding_valued", "client_id_unique"])
        severity = draw.choice(["critical", "warning", "Critical", None])
        rows.append(
            (
                f"{run_ts:%Y%m%dT%H%M%SZ}",
                run_ts,
                check,
                severity,
                None,
                status,
                count,
                "",
            )
        )
    return rows
