import hashlib
from random import Random

import numpy as np

import corpus_pipeline
from tests.helpers import create_df, collect_tuples
from tests.llm.texts import (
    BENCHMARK_SCHEMA,
    CONFLICTING_COLUMNS,
    documents,
    generate_edge_case_rows,
    generate_text,
)


def write_input_data(spark, path, doc_rows, benchmark_rows) -> str:
    documents(spark, doc_rows).write.parquet(f"{path}/documents.parquet")
    create_df(spark, BENCHMARK_SCHEMA, benchmark_rows).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(
    spark, tmp_path, plain_encoding
):
    rng = Random(1)
    passage = generate_text(rng, 60)
    benchmark_text = generate_text(rng, 14)
    clean_texts = {doc_id: generate_text(rng, 150) for doc_id in range(40)} | {
        40: generate_text(rng, 20_000),
        41: f"{passage}!",
    }
    unique_text = generate_text(rng, 70)
    dirty_rows = [
        (50, generate_text(rng, 90).upper()),
        (51, clean_texts[0]),
        (52, f"{clean_texts[40]} More"),
        (53, f"{unique_text} {passage}"),
    ]
    dirty_rows += [
        (54, f"{generate_text(rng, 80)} {benchmark_text}"),
        (55, clean_texts[1][:500]),
    ]
    data_dir = write_input_data(
        spark,
        tmp_path,
        [*clean_texts.items(), *dirty_rows, *generate_edge_case_rows(rng)],
        [(1, benchmark_text)],
    )

    docs, dropped_ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        output_df = spark.read.parquet(f"{data_dir}/{name}")
        assert output_df.dtypes == docs.dtypes
        assert collect_tuples(output_df.select(CONFLICTING_COLUMNS).distinct()) == [
            tuple(f"my {name}" for name in CONFLICTING_COLUMNS)
        ]
        dropped_ids_by_stage.append(
            {
                doc_id
                for (doc_id,) in collect_tuples(
                    docs.select("doc_id").exceptAll(output_df.select("doc_id"))
                )
            }
        )
        docs = output_df
    assert dropped_ids_by_stage == [
        {50, 9001, 9002, 9003, 9004, 9005, None},
        {51, 52, 9006},
        {55},
        {54},
    ]
    assert docs.filter("n_chars != length(text)").isEmpty()

    decoded_texts = {}
    for row in corpus_pipeline.run(spark, data_dir).collect():
        decoded = plain_encoding.decode_bytes(
            np.frombuffer(row.token_ids, "<u4").tolist()
        )
        assert hashlib.sha256(decoded).hexdigest() == row.decoded_sha256
        decoded_texts[row.doc_id] = decoded.decode()
    assert {
        doc_id: text for doc_id, text in decoded_texts.items() if doc_id in range(100)
    } == clean_texts | {53: f"{unique_text} "}


def test_empty_input(spark, tmp_path):
    assert (
        collect_tuples(
            corpus_pipeline.run(spark, write_input_data(spark, tmp_path, [], []))
        )
        == []
    )
