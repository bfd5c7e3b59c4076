"""Tests that each pipeline stage removes exactly the documents it targets. All insults are synthetic."""

import inspect

import pytest

import corpus_pipeline
from payeelink.llm import queries
from payeelink.llm.frames import stored
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows

BENCHMARK_ITEM = generate_text("item", 25)
CLEAN_DOCUMENTS = {
    doc_id: generate_text(doc_id, 60 + 5 * doc_id) for doc_id in range(150)
}
BAD_DOCUMENTS_BY_STAGE = {
    "toxicity": {
        n: f"Grobnik {generate_text(n)} snarvel, quozzle." for n in range(200, 230)
    },
    "quality": {n: generate_text(n).replace(" ", " ### ") for n in range(300, 330)},
    "simhash_near_dedup": {
        400: CLEAN_DOCUMENTS[3],
        401: CLEAN_DOCUMENTS[3].replace(" ", "  ", 2),
        402: CLEAN_DOCUMENTS[9],
    },
    "decontamination": {
        500: f"{generate_text(500)} {BENCHMARK_ITEM}",
        501: f"{BENCHMARK_ITEM[:100]} {generate_text(501)}",
    },
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    documents = [
        *CLEAN_DOCUMENTS.items(),
        *(
            row
            for bad_docs in BAD_DOCUMENTS_BY_STAGE.values()
            for row in bad_docs.items()
        ),
    ]
    labels = [
        (
            doc_id,
            int(doc_id not in BAD_DOCUMENTS_BY_STAGE["quality"]),
            int(doc_id in BAD_DOCUMENTS_BY_STAGE["toxicity"]),
        )
        for doc_id, _ in documents[::2]
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return write_corpus(
        corpus_dir, documents=documents, labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )


def test_each_stage_removes_only_its_target_documents(spark, data):
    documents_df = spark.read.parquet(f"{data}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stored(stage(spark, documents_df, data), name)
        assert filtered_df.dtypes == documents_df.dtypes
        assert collect_sorted_rows(filtered_df) == [
            row
            for row in collect_sorted_rows(documents_df)
            if row[0] not in BAD_DOCUMENTS_BY_STAGE[name]
        ], name
        documents_df = filtered_df


def test_pipeline_encodes_clean_documents_as_token_ids(spark, data):
    encoded = collect_sorted_rows(corpus_pipeline.run(spark, data))
    assert [doc_id for doc_id, *_ in encoded] == list(CLEAN_DOCUMENTS)
    assert all(
        len(token_ids) == count >= len(CLEAN_DOCUMENTS[doc_id].split())
        for doc_id, token_ids, count in encoded
    )


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(spark, data, name, stage):
    documents_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    result_df = stage(spark, documents_df, data)
    assert {(None,), (50,), (51,)} <= set(collect_sorted_rows(result_df, "doc_id"))
    assert name == "bpe_encoding" or set(collect_sorted_rows(result_df)) <= set(
        collect_sorted_rows(documents_df)
    )


QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters)[:2] == ["spark", "data"]
]


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.language_model_scores, queries.token_checksums, corpus_pipeline.run],
    ids=lambda query: query.__name__,
)
def test_single_document_with_null_text_is_preserved(spark, tmp_path, query):
    data_dir = write_corpus(
        tmp_path,
        documents=[(2, None)],
        labels=[(2, 1, 1)],
        benchmark=[(1, BENCHMARK_ITEM)],
    )
    assert collect_sorted_rows(query(spark, data_dir))[0][0] == 2
