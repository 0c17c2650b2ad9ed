from pathlib import Path

import pytest

import corpus_pipeline
import postpulse
from postpulse.cli import get_public_functions
from postpulse.llm import jobs
from postpulse.llm.corpus import TABLES
from postpulse.llm.tokenization import Tokenizer
from postpulse.sources.scratch import saved
from tests.helpers import records, collect_sorted_tuples
from tests.llm.corpora import (
    collect_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_parquet_table,
)


@pytest.fixture(scope="module")
def empty_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).limit(0).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    passage = generate_text("passage", 60)
    question = generate_text("question", 20)
    benchmark_df = spark.createDataFrame([(1, question)], TABLES["benchmark"])
    benchmark_df.coalesce(1).write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = {
        1: generate_text(1, 100),
        2: generate_text(2, 4_000),
        3: generate_text(2, 4_000).upper() + " again",
        4: f"{generate_text(4, 50)}<{passage}",
        5: f"{passage}>{generate_text(5, 50)}",
        6: f"{generate_text(6, 50)} {question}",
    }
    edge_case_rows = [
        (doc_id, text, {904: "yy", 906: "zz"}.get(doc_id))
        for doc_id, text in make_edge_case_rows()
    ]
    docs_df = make_documents_df(
        spark,
        [(*row, "xx") for row in texts.items()]
        + edge_case_rows
        + [(8, "язык без примеров")],
    )
    columns, ids_by_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = saved(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.columns == columns
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_columns(docs_df, "doc_id")]
        )
    assert ids_by_stage == [
        [-(2**63), 1, 2, 3, 4, 5, 6, 904, 905, 906, 907, 907, 908, 908, None],
        [-(2**63), 1, 2, 4, 5, 6, 904, 905, 906, 907, 908, 908, None],
        [-(2**63), 1, 2, 4, 5, 6, 904, 905, 907, 908, 908, None],
        [-(2**63), 1, 2, 4, 5, 904, 905, 907, 908, 908, None],
    ]
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).where(
        "doc_id BETWEEN 1 AND 6"
    )
    expected_texts = {
        1: texts[1],
        2: texts[2],
        4: f"{generate_text(4, 50)}<",
        5: f">{generate_text(5, 50)}",
    }
    actual = collect_sorted_tuples(
        encoded_df.select("doc_id", Tokenizer(spark).decode("ids"), "n_chars")
    )
    assert actual == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]


def test_pipeline_keeps_most_documents_and_removes_duplicates_and_contamination(
    spark, smallest_data
):
    texts = [row["text"] for row in records(corpus_pipeline.run(spark, smallest_data))]
    assert (
        len(set(texts))
        == len(texts)
        > 0.75 * len(read_parquet_table(smallest_data, "documents"))
    )
    assert not any(
        item in text
        for item in read_parquet_table(smallest_data, "benchmark")["text"].to_pylist()
        for text in texts
    )


@pytest.mark.parametrize(
    "job",
    [*get_public_functions(jobs).values(), corpus_pipeline.run],
    ids=lambda job: job.__name__,
)
def test_jobs_return_no_rows_for_empty_tables(spark, empty_data, job):
    assert records(job(spark, empty_data)) == []


def test_llm_package_is_not_imported_elsewhere_in_library():
    non_llm_files = [
        file
        for file in Path(postpulse.__file__).parent.rglob("*.py")
        if file.parent.name != "llm"
    ]
    assert non_llm_files and not [
        file for file in non_llm_files if "postpulse.llm" in file.read_text()
    ]
