"""Tests for landing file ingestion. All file contents are synthetic, including the deliberately corrupt ones."""

import os
import re
from datetime import date
from pathlib import Path

import pytest

from candlemill import schemas
from candlemill.plans.landed import daily_file_load, load_files, scan_files
from candlemill.sources.landed import parse_files, read_landing_folder
from candlemill.sources.nifty import create_ticker_universe
from candlemill.storage.warehouse import BRONZE, SKIPPED_FILES
from tests.builders import make_df, collect_sorted_tuples

HEADER = "Date,Open,High,Low,Close,Volume\n"
INVALID_NUMBERS = ("NaN", "inf", "5d", " 5", "5\r", '"5"', ".", "٥")
JSON_RECORD = '{"Date":"2025-01-02","Close":4}'


def parse_closes_or_error(spark, file_format: str, body: str | None) -> str | list:
    """Parse a file and return its error code, or its close prices if parsing succeeds."""
    parsed = parse_files(
        make_df(
            spark, schemas.QUOTE_FILES, [{"file_format": file_format, "body": body}]
        )
    ).first()
    return parsed.fault or [record.close for record in parsed.records]


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (None, []),
        ("\r\n\n", []),
        (HEADER, []),
        (
            "\n"
            + HEADER
            + "2025-01-02,1,2,3,4,5\r\n\r\n2025-01-02 00:00:00+05:30,,,,,",
            [4, None],
        ),
        ("Volume,x,Close,x,Low,High,Open,Date\n5,a,4,b,3,2,1,2024-02-29T", [4]),
        (
            HEADER
            + "\n".join(
                f"2025-01-02,1,2,3,{close},5" for close in ("+1.", "-.5", "25E-1")
            ),
            [1, -0.5, 2.5],
        ),
        ("Date,Open,High,Low,Volume\n", "bad_header"),
        ("Close," + HEADER, "bad_header"),
        (HEADER.lower(), "bad_header"),
        (HEADER + "2025-01-02,1,2,3,4", "bad_record"),
        (HEADER + "2025-01-02,1,2,3,4,5,", "bad_record"),
        (HEADER + "2025-01-02,1,2,3,4,5\n ", "bad_record"),
        *(
            (HEADER + f"{day},1,2,3,4,5", "bad_record")
            for day in ("", "2025-02-29", "2025-1-2 00", " 2025-01-02")
        ),
        *((HEADER + f"2025-01-02,1,2,3,4,{n}", "bad_record") for n in INVALID_NUMBERS),
    ],
)
def test_csv_parsing(spark, body, expected):
    assert parse_closes_or_error(spark, "csv", body) == expected


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("", []),
        (f" {JSON_RECORD} \r\n\n{JSON_RECORD}", [4, 4]),
        (
            '{"Date":"2025-01-02 00:00:00+05:30","Close":null,"close":"x","bad":"y","More":{"Close":[]}}',
            [None],
        ),
        ('{"Close":1e2,"Date":"2025-01-02"}', [100]),
        *(
            (JSON_RECORD + suffix, "bad_record")
            for suffix in (
                JSON_RECORD,
                "," + JSON_RECORD,
                " x",
                "}",
                "]",
                ',"a":1',
                ",",
            )
        ),
        *(
            (line, "bad_record")
            for line in (
                JSON_RECORD[:-1],
                f"[{JSON_RECORD}]",
                "null",
                "{}",
                " ",
                JSON_RECORD.replace('"', "'"),
            )
        ),
        *(
            (JSON_RECORD.replace("4", n), "bad_record")
            for n in ('"4"', '""', '"NaN"', "NaN", "true", "[4]", "{}", "04")
        ),
        ('{"Date":20250102}', "bad_record"),
        ('{"date":"2025-01-02"}', "bad_record"),
    ],
)
def test_json_parsing(spark, body, expected):
    assert parse_closes_or_error(spark, "json", body) == expected


def test_unknown_format_is_rejected_unless_file_is_empty(spark):
    assert (
        parse_closes_or_error(spark, "xml", JSON_RECORD),
        parse_closes_or_error(spark, "xml", "\n"),
    ) == ("unknown_format", [])


def write_landing_files(
    folder: Path,
    contents_by_path: dict[str, str],
    start_mtime: float = 0,
    mtime_step: float = 1,
) -> str:
    for index, (path, content) in enumerate(contents_by_path.items()):
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(content)
        os.utime(folder / path, (start_mtime + index * mtime_step,) * 2)
    return str(folder)


def file_id(position: int) -> int:
    """Return the ID of the file written by `write_landing_files` at the given 1-based position."""
    return (position - 1) * 10**9 + 1


@pytest.fixture
def landed(spark, tmp_path):
    contents_by_path = {
        "M&M.NS/z.csv": HEADER + "2025-01-02,1,2,3,9,5.9\n2025-01-02,1,2,3,8,1",
        "ticker=M&M.NS/a.json": JSON_RECORD + "\n" + JSON_RECORD.replace("-02", "-03"),
        "B B.NS/a.csv": "<html>busy</html>",
        "B B.NS/b.csv": HEADER,
        "B B.NS/c.csv": HEADER + "2025-01-02,1,2,3,4,5\n2025-01-03,1,1e8,3,4,5",
        "OTHER.NS/a.json": JSON_RECORD,
        "B B.NS/zero.csv": "",
        "B B.NS/_SUCCESS": "",
        "_SUCCESS": "",
    }
    return read_landing_folder(
        spark, write_landing_files(tmp_path / "landing 100%", contents_by_path)
    )


def test_scan_reports_bad_files_without_blocking_others(landed, warehouse):
    parsed_file_ids = collect_sorted_tuples(
        scan_files(landed, warehouse).select("file_id").distinct(), "file_id"
    )
    assert parsed_file_ids == [(file_id(position),) for position in (1, 2, 5, 6)]
    assert collect_sorted_tuples(
        warehouse.read(SKIPPED_FILES), "file_id", "ticker", "reason"
    ) == [
        (file_id(3), "B B.NS", "bad_header"),
        (file_id(4), "B B.NS", "empty"),
        (file_id(7), "B B.NS", "empty"),
    ]


def test_file_ids_are_stable_and_skipped_files_accumulate_across_folders(
    spark, tmp_path, warehouse
):
    def write_and_scan(folder: str, path: str, mtime: float) -> list[tuple]:
        scan_files(
            read_landing_folder(
                spark, write_landing_files(tmp_path / folder, {path: ""}, mtime)
            ),
            warehouse,
        )
        return collect_sorted_tuples(warehouse.read(SKIPPED_FILES), "ticker", "file_id")

    assert write_and_scan("first", "A/a.csv", 5) == [("A", file_id(6))]
    assert write_and_scan("first", "B/a.csv", 0) == [
        ("A", file_id(6)),
        ("B", file_id(1)),
    ]
    assert write_and_scan("second", "C/a.csv", 5) == [
        ("A", file_id(6)),
        ("B", file_id(1)),
        ("C", file_id(6)),
    ]


def test_load_reports_every_file_and_is_idempotent(spark, landed, warehouse):
    universe = create_ticker_universe(spark, ["M&M.NS", "B B.NS"])
    load_report = load_files(landed, universe, warehouse)
    assert collect_sorted_tuples(
        load_report,
        "file_id",
        "status",
        "record_count",
        "inserted_rows",
        "inserted_volume",
    ) == [
        (file_id(1), "loaded", 2, 1, 5),
        (file_id(2), "loaded", 2, 1, 0),
        (file_id(3), "corrupt", 0, 0, 0),
        (file_id(4), "empty", 0, 0, 0),
        (file_id(5), "unstorable", 2, 0, 0),
        (file_id(6), "unlisted", 0, 0, 0),
        (file_id(7), "empty", 0, 0, 0),
    ]
    assert load_files(landed, universe, warehouse).filter("inserted_rows > 0").isEmpty()
    assert collect_sorted_tuples(warehouse.read(BRONZE), "date", "close") == [
        (date(2025, 1, 2), 9),
        (date(2025, 1, 3), 4),
    ]
