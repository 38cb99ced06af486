"""Helpers for building small test tables with hand-computed expected results. 6 January 2025 is a Monday."""

from datetime import date, datetime, timedelta

from postingmill.schemas import TABLES
from tests.helpers import sorted_rows

_SEQUENCE_COLUMNS = ("ingest_seq", "file_id", "profile_seq", "search_id")


def at(day: int, **offset: float) -> datetime:
    """Return midnight on ``day`` (day 1 is 1 January 2025), plus an optional ``timedelta`` offset."""
    return datetime(2025, 1, 1) + timedelta(day - 1, **offset)


def date_for_day(day: int) -> date:
    return at(day).date()


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def fill_required_columns(table_name: str, rows: list[dict]) -> list[dict]:
    """Fill missing non-nullable columns with defaults. Unique columns default to the zero-based row index."""
    timestamps = dict.fromkeys(
        ["fetched_at", "landed_at", "started_at", "reviewed_at"], at(6)
    )
    defaults = {"run_id": 1, "is_internship": False, "is_remote": False, **timestamps}
    filled_rows = (
        {**defaults, **dict.fromkeys(_SEQUENCE_COLUMNS, index), **row}
        for index, row in enumerate(rows)
    )
    return [
        {column: row.get(column) for column in TABLES[table_name].names}
        for row in filled_rows
    ]


def rows(*expected: tuple) -> list[tuple]:
    return sorted_rows(list(expected))
