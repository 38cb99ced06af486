"""Round-trip tests for file and table I/O. All text and malformed files are synthetic."""

import csv
import json
import os
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from postingmill.plans.ingest import ingest_files, with_start_offsets
from postingmill.quality.files import profile_json_fields
from postingmill.schemas import CLEAN_FIELDS, JOBS, RAW_POSTINGS, TABLES
from postingmill.sources import documents, landing
from postingmill.sources.backup import backup_postings, read_backup
from postingmill.sources.csv_export import read_jobs_csv, write_jobs_csv
from postingmill.sources.lookup_table import LookupTable
from postingmill.sources.stores import AppendTable, KeyedTable, SnapshotTable
from postingmill.sources.tables import read_table
from tests.helpers import (
    create_df,
    sorted_rows,
    get_query_plan,
    settings,
    shuffled_columns,
    read_part_files,
    collect_tuples,
)

EDGE_CASE_TOKENS = [
    " ",
    ",",
    '"',
    "\\",
    "\r",
    "\n",
    "\r\n",
    "\t",
    "#",
    "'",
    "a",
    "ß",
    "🌍",
    " ",
    "\ufeff",
    "\0",
    "null",
]


def generate_edge_case_strings(count: int) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(EDGE_CASE_TOKENS, k=rng.randrange(7))) for _ in range(count)
    ] + ["long " * 20_000]


def create_landed_files_df(spark, *contents: str):
    return create_df(
        spark,
        TABLES["landed_files"],
        [(n, datetime(2025, 1, 1), text) for n, text in enumerate(contents)],
    )


def test_csv_export_round_trips_with_standard_reader(spark, tmp_path):
    texts = generate_edge_case_strings(400)
    posted_date = datetime(2025, 3, 30, 2, 30, 0, 999_999)
    rows = [
        (text, text, str(n), None, "", posted_date, None, True, False, None, text, n)
        for n, text in enumerate(texts)
    ]
    write_jobs_csv(create_df(spark, JOBS, rows).repartition(3), str(tmp_path))

    actual = []
    for path in tmp_path.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            header, *csv_rows = csv.reader(file)
        assert header == CLEAN_FIELDS.names
        actual += map(tuple, csv_rows)
    expected = [
        (
            text,
            text,
            str(n),
            "",
            "",
            "2025-03-30 02:30:00",
            "",
            "True",
            "False",
            "",
            text,
        )
        for n, text in enumerate(texts)
    ]
    assert sorted(actual) == sorted(expected)
    assert sorted(
        collect_tuples(read_jobs_csv(spark, str(tmp_path)).fillna(""))
    ) == sorted(expected)


def test_backup_round_trip_preserves_all_values(spark, tmp_path):
    ingest_metadata = {
        "run_id": 1,
        "fetched_at": datetime(2025, 3, 30, 2, 30, 0, 123_456),
    }
    rows = [
        {
            "ingest_seq": 2**62 + n,
            **ingest_metadata,
            "job_title": text,
            "job_insights": [None, text][: n % 3],
        }
        for n, text in enumerate(generate_edge_case_strings(100))
    ]
    raw_df = create_df(
        spark, RAW_POSTINGS, [*rows, {"ingest_seq": -1, **ingest_metadata}]
    )
    backup_postings(raw_df.limit(3), str(tmp_path))
    backup_postings(raw_df, str(tmp_path))
    assert sorted_rows(read_backup(spark, str(tmp_path))) == sorted_rows(raw_df)


def test_split_records_requires_single_valid_json_array_of_objects(spark):
    valid_files = {"[]": 0, " [ {} ]\r\n": 1, '[{"a": "]"}, {"a": [{}], "a": null}]': 2}
    invalid_files = [
        "",
        "null",
        "{}",
        '"[]"',
        "[{}",
        "[{},]",
        "[{}] x",
        "[{}]]",
        "[{}],[{}]",
        "[{}][{}]",
    ]
    invalid_files += ["[null]", "[[{}]]", '["{}"]', '[{}, ""]', "[{}, 1]"]
    invalid_files += [
        "[{'a': 1}]",
        '[{"a": NaN}]',
        '[{"a": 01}]',
        '[{"a": "\t"}]',
        "\ufeff[]",
    ]
    files_df = create_landed_files_df(spark, *valid_files, *invalid_files)
    record_counts_df = files_df.select(
        "content", F.array_size(landing.split_records(F.col("content")))
    )
    assert dict(collect_tuples(record_counts_df)) == valid_files | dict.fromkeys(
        invalid_files
    )


def test_raw_field_parsing_handles_unexpected_types(spark):
    json_objects = [
        {
            "job_id": 10**25,
            "job_title": {"de": ["a", 1]},
            "job_insights": {"a": [1]},
            "job_url": False,
        },
        {"job_insights": [None, 1, ["x"]], "JOB_ID": "other case"},
        {"job_insights": '["x"]', "job_url": "kept"},
    ]
    records_df = landing.explode_records(
        landing.parse_files(
            landing.records_to_landed_files(spark, json_objects, datetime(2025, 1, 1))
        )
    )
    assert collect_tuples(
        landing.with_raw_fields(records_df).select(
            "job_id", "job_title", "job_insights", "job_url"
        )
    ) == [
        (str(10**25), '{"de":["a",1]}', None, "false"),
        (None, None, [None, "1", '["x"]'], None),
        (None, None, None, "kept"),
    ]


def test_field_profile_counts_duplicate_key_once_using_last_value(spark):
    content = (
        r'[{"a": 1, "b": {"c": 1, "c": 2}, "a": "1", "": "true", "q\":\"": "\\"}, {}]'
    )
    assert sorted_rows(
        profile_json_fields(create_landed_files_df(spark, content)).select(
            "field", "json_type", "records"
        )
    ) == sorted_rows(
        [
            ("a", "string", 1),
            ("b", "object", 1),
            ("", "string", 1),
            ('q":"', "string", 1),
        ]
    )


def test_ingest_preserves_unknown_fields_and_order_and_quarantines_invalid_files(
    spark, tmp_path
):
    first_records = [{"job_id": 1, "position": "Lead", "ingest_seq": "theirs"}, {}]
    second_records = [{"details": {"staff": [5, "🌍"]}}]
    files_df = create_landed_files_df(
        spark, json.dumps(first_records), "<html>", "[]", json.dumps(second_records)
    ).repartition(3)
    ingest_files(files_df, str(tmp_path / "backup"), str(tmp_path / "bad"))

    backup_rows = sorted(
        map(json.loads, read_part_files(tmp_path / "backup").splitlines()),
        key=lambda row: row["ingest_seq"],
    )
    assert [
        row["record"] for row in backup_rows
    ] == first_records + second_records and len(
        {row["ingest_seq"] for row in backup_rows}
    ) == 3
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "bad")).select("file_id", "content")
    ) == [(1, "<html>")]


def test_ingest_preserves_numeric_literals_in_rows_and_backup(spark, tmp_path):
    record = (
        '{"job_id":4200179442.0,"applicant_count":12345678.5,"job_url":1e400,"company":{"a":[-0,1.50]},'
        '"job_insights":[2E+3,"2.0"],"job_title":"say \\"1.0\\": 1.0,","unknown":-0.10}'
    )
    files_df = create_landed_files_df(
        spark, f"[ {record} ]", '[{1.5: "a number is no key"}]', '[{"a": 1.}]'
    )
    ingested_df = ingest_files(
        files_df, str(tmp_path / "backup"), str(tmp_path / "bad")
    )
    columns = [
        "job_id",
        "applicant_count",
        "job_url",
        "company",
        "job_insights",
        "job_title",
    ]
    expected = [
        (
            "4200179442.0",
            "12345678.5",
            "1e400",
            '{"a":[-0,1.50]}',
            ["2E+3", "2.0"],
            'say "1.0": 1.0,',
        )
    ]
    assert collect_tuples(ingested_df.select(columns)) == expected
    assert record in read_part_files(tmp_path / "backup")
    assert (
        collect_tuples(read_backup(spark, str(tmp_path / "backup")).select(columns))
        == expected
    )


def test_ingest_preserves_order_for_min_and_max_file_ids(spark, tmp_path):
    file_ids = [-(2**63), 0, 2**63 - 1]
    files = [
        (n, datetime(2025, 1, 1), json.dumps([{"job_id": n}, {"job_id": f"{n}b"}]))
        for n in reversed(file_ids)
    ]
    ingest_files(
        create_df(spark, TABLES["landed_files"], files),
        str(tmp_path / "backup"),
        str(tmp_path / "bad"),
    )
    ordered_df = (
        read_backup(spark, str(tmp_path / "backup"))
        .orderBy("ingest_seq")
        .select("job_id")
    )
    assert collect_tuples(ordered_df) == [
        (f"{n}{suffix}",) for n in file_ids for suffix in ("", "b")
    ]


def test_files_are_ordered_by_time_and_name_without_shuffling_their_contents(
    spark, tmp_path
):
    for name, mtime_offset in {"c": 1, "b": 2, "a": 2, "d": 3}.items():
        (tmp_path / name).write_text(f'[{{"job_id": "{name}"}}]')
        os.utime(tmp_path / name, (1_700_000_000 + mtime_offset,) * 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        files_df = with_start_offsets(
            landing.parse_files(landing.read_landing_folder(spark, str(tmp_path)))
        )
        assert not shuffled_columns(files_df) and "records" in shuffled_columns(
            files_df.orderBy("start")
        )
    assert [
        json.loads(row.records[0])["job_id"]
        for row in files_df.orderBy("start").collect()
    ] == list("cabd")


def test_document_preserves_line_order_across_partitions_and_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(documents, "_LINES_PER_FILE", 7)
    lines_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id % 7 = 6, '', string(id)) AS line"
    )
    documents.write_document(lines_df, str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) > 4
    result_df = documents.read_document(spark, str(tmp_path)).orderBy("part", "index")
    assert collect_tuples(result_df.select("line")) == collect_tuples(lines_df)


@pytest.mark.parametrize(
    ("mine", "target"),
    [("notes.txt", "."), ("partners.csv", "."), ("report.md", "report.md")],
)
def test_write_document_does_not_overwrite_unrelated_files(
    spark, tmp_path, mine, target
):
    (tmp_path / mine).write_text("mine")
    with pytest.raises(FileExistsError):
        documents.write_document(
            create_df(spark, "line string", [("text",)]), str(tmp_path / target)
        )
    assert (tmp_path / mine).read_text() == "mine"


def test_lookups_use_partition_pruning_and_predicate_pushdown(
    spark, messy_dir, tmp_path
):
    jobs_df = read_table(spark, messy_dir, "stored_jobs")
    table = LookupTable(spark, str(tmp_path))
    table.replace(jobs_df)
    for country in ("", "Germany ", "germany"):
        assert (
            sorted_rows(table.in_country(country))
            == sorted_rows(jobs_df.filter(F.col("country") == country))
            != []
        )
    assert "PartitionFilters: [isnotnull(country_bucket" in get_query_plan(
        table.in_country("Austria")
    )
    assert "PartitionFilters: [isnotnull(posted_week" in get_query_plan(
        table.posted_since(datetime(2025, 3, 20))
    )
    assert "EqualTo(company,Acme)" in get_query_plan(table.of_company("Acme"))


def create_numbers_df(spark, *values: int):
    return create_df(spark, "number int", zip(values))


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "number int")
    assert collect_tuples(table.read()) == []
    table.append(create_numbers_df(spark, 1), 0)
    table.append(create_numbers_df(spark, 1), 0)
    create_numbers_df(spark, 99).write.parquet(str(tmp_path / "data-1"))
    assert collect_tuples(table.read()) == [(1,)]
    table.append(create_numbers_df(spark, 2))
    assert (sorted_rows(table.read()), collect_tuples(table.read(before=1))) == (
        [(1,), (2,)],
        [(1,)],
    )


def test_snapshot_supports_self_overwrite_and_removes_old_versions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "number int")
    table.replace(create_numbers_df(spark, 1))
    for _ in range(3):
        table.replace(table.read().selectExpr("number * 2 AS number"))
    assert collect_tuples(table.read()) == [(8,)]
    assert len(list(tmp_path.glob("data-*"))) == 2


def test_keyed_table_upserts_and_deletes_match_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    rng, expected_state = random.Random(2), {}
    for version in range(8):
        *upserted_keys, deleted_key = rng.sample([None, *range(5)], 3)
        previous_state = expected_state
        expected_state = expected_state | dict.fromkeys(upserted_keys, version)
        expected_state.pop(deleted_key, None)
        upserts_df = create_df(
            spark, "key int, value int", [(key, version) for key in upserted_keys]
        )
        table.update(
            upserts_df, version, removed=create_df(spark, "key int", [(deleted_key,)])
        )
        assert sorted_rows(table.read()) == sorted_rows(expected_state.items())
    assert sorted_rows(table.read(before=7)) == sorted_rows(previous_state.items())
    assert len(list(tmp_path.glob("data-*"))) <= 6


def test_small_keyed_table_updates_and_lookups_avoid_full_rewrite_and_scan(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), "id bigint, value bigint", ["id"])
    table.update(
        spark.range(400_000, numPartitions=1).selectExpr("id", "id AS value"), 0
    )
    base_files = sorted((tmp_path / "data-0").iterdir())
    for version in range(1, 5):
        table.update(
            create_df(spark, "id bigint, value bigint", [(7, -version)]),
            version,
            removed=spark.range(8, 9),
        )
    assert sorted((tmp_path / "data-0").iterdir()) == base_files

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = table.read(
            matching=create_df(spark, "id bigint", [(7,), (8,), (399_999,)])
        )
        assert sorted(collect_tuples(result_df)) == [(7, -4), (399_999, 399_999)]
    leaves = result_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    assert (
        0
        < sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 50_000
    )
