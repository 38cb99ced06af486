"""Test helpers for building small DataFrames and comparing results."""

import io
import itertools
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postingmill.catalog import Query, sql_definition
from postingmill.operators.broadcasting import MAX_BROADCAST_BYTES_SETTING
from postingmill.operators.skew import MIN_HOT_ROWS_SETTING
from postingmill.schemas import TABLES
from postingmill.sources.stores import CommittedTable

# Force small test inputs through the large-scale code paths: salting, slicing and no broadcast joins.
LARGE_DATA_SETTINGS = {
    MIN_HOT_ROWS_SETTING: "2",
    MAX_BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping_after_commits(count: int) -> Iterator[None]:
    original_commit = CommittedTable._commit
    commit_counter = itertools.count(1)

    def commit_then_crash(*args) -> None:
        original_commit(*args)
        if next(commit_counter) == count:
            raise SimulatedCrash

    with mock.patch.object(CommittedTable, "_commit", commit_then_crash):
        yield


def create_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def sorted_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(
        collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=sort_key
    )


def read_part_files(directory: str | Path) -> str:
    """Read and concatenate a directory's part files in filename order."""
    return "".join(
        path.read_bytes().decode() for path in sorted(Path(directory).glob("part-*"))
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all shuffle input columns in the query plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_query_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


@contextmanager
def recording(owner: object, function: str) -> Iterator[list[tuple]]:
    """Spy on a function or method, recording each call as an (*args, result) tuple."""
    original, calls = getattr(owner, function), []

    def record_call(*args):
        calls.append((*args, original(*args)))
        return calls[-1][-1]

    with mock.patch.object(owner, function, record_call):
        yield calls


def group_by_label(labelled_members) -> set[frozenset]:
    """Group (member, label) pairs by label and return the member sets."""
    groups = defaultdict(set)
    for member, label in labelled_members:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def brute_force_components(edges) -> set[frozenset]:
    """Compute the connected components of an edge list by brute force."""
    components = set()
    for edge in edges:
        overlapping = {
            component for component in components if not component.isdisjoint(edge)
        }
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def connect_duckdb(data_dir: str | Path):
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_reference_sql(
    result_df: DataFrame, query: Query, data_dir: str | Path
) -> None:
    """Assert that the schema and rows match the reference SQL, including row order if it has an ORDER BY."""
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
    )
    sql = sql_definition(query)
    connection = connect_duckdb(data_dir)
    expected_schema = [
        (name, dtype)
        for name, dtype, *_ in connection.sql(f"DESCRIBE {sql}").fetchall()
    ]
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in result_df.dtypes
    ] == expected_schema

    actual = collect_tuples(result_df)
    expected = connection.sql(sql).fetchall()
    if not re.search("^ORDER BY", sql, re.MULTILINE):
        actual = sorted_rows(actual)
        expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected
