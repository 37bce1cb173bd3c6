"""Test the predefined corpus queries on realistic tables, and the pipeline on a corpus with injected test cases."""

import hashlib
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    generate_text,
    tokenizer,
)
from tests.support import assert_same_rows, settings
from zonewatt.llm import queries, queries_sql
from zonewatt.llm.feistel import FeistelCipher
from zonewatt.llm.pseudonyms import replace_personal_data


@pytest.fixture(scope="module")
def texts(tiny_tables):
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{tiny_tables}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.license_labels, queries_sql.BASE_LICENSE_PLACES),
    ],
    ids=["repeated passages", "licences"],
)
def test_query_matches_reference_sql(spark, sample_tables, query, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(statement).to_arrow_table()
    assert_same_rows(
        query(spark, sample_tables).select(expected.column_names), expected
    )


def test_manifest_contains_sizes_and_checksums(spark, tiny_tables, texts):
    manifest_df = queries.shard_manifest(spark, tiny_tables).select(
        "doc_id", "size", "text_crc32", "law", "grown_shard"
    )
    assert to_multiset(manifest_df) == to_multiset(
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    )


def test_fingerprints_are_sixteen_hex_digits(spark, tiny_tables, texts):
    fingerprints_df = queries.near_duplicates(spark, tiny_tables).select(
        "doc_id", "fingerprint"
    )
    assert to_multiset(fingerprints_df) == to_multiset(
        (doc_id, f"{brute_force.compute_fingerprint(text):016x}")
        for doc_id, text in texts.items()
    )


def test_extracts_all_paragraphs_without_boilerplate(spark, tiny_tables):
    html_by_page_id = {
        row["page_id"]: row["html"]
        for row in pq.read_table(f"{tiny_tables}/pages.parquet").to_pylist()
    }
    result_rows = queries.page_main_texts(spark, tiny_tables).collect()
    assert {row.page_id: row.text.count("\n") for row in result_rows} == {
        page_id: html.count("<p>") for page_id, html in html_by_page_id.items()
    }
    assert all(
        row.n_chars == len(row.text) and "©" not in row.text for row in result_rows
    )


def write_inputs(spark, data_dir, rows, labels=(), benchmark_texts=()):
    docs = create_documents_df(
        spark, rows, clashing=["row", "kept", "fingerprint", "n_replaced"]
    )
    docs.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(list(labels), "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(
        list(enumerate(benchmark_texts)), "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    processor = SentencePieceProcessor(model_file=tokenizer(queries.PIECE_MODEL))
    key = "a key made up for the test"
    clean_rows = [
        *((doc_id, generate_text(doc_id, 300)) for doc_id in range(40)),
        (None, generate_text(40, 300)),
        (0, generate_text(41, 300)),
    ]
    # The low-quality texts and the card number are synthetic.
    low_quality_rows = [
        (doc_id, generate_text(doc_id).replace(" ", "### ")) for doc_id in (50, 51)
    ]
    pii_row = (60, f"{generate_text(60, 300)} 4111111111111111")
    contaminated_row = (61, f"{generate_text(61, 300)} {generate_text(99, 20)}")
    duplicate_rows = [clean_rows[1], (70, clean_rows[2][1].replace("ka", "Ka", 1))]
    rows = [
        *clean_rows,
        *low_quality_rows,
        pii_row,
        contaminated_row,
        *duplicate_rows,
        *enumerate(EDGE_CASE_TEXTS[:6], start=80),
    ]
    write_inputs(
        spark,
        tmp_path,
        rows,
        [*((doc_id, 1) for doc_id in range(30)), (50, 0)],
        [generate_text(99, 20)],
    )
    with settings(spark, {queries.PSEUDONYM_KEY_SETTING: key}):
        result_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = [
        *clean_rows,
        (60, replace_personal_data(pii_row[1], FeistelCipher(key))[0]),
    ]
    assert (
        to_multiset((row.doc_id, processor.decode(row.ids)) for row in result_rows)
        == to_multiset(expected)
        and expected[-1] != pii_row
    )
    for row in result_rows:
        hash_inputs = [",".join(map(str, row.ids)), processor.decode(row.ids)]
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(row.ids),
            *digests,
        )


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    tokenizer(queries.PIECE_MODEL)
    write_inputs(spark, tmp_path, EDGE_CASE_DOCS, [(None, 1), (20, None)], [None])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    filtered_df, deduplicated_df, decontaminated_df, pseudonymized_df, encoded_df = (
        stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    assert to_multiset(filtered_df) == to_multiset(
        row
        for row in docs.collect()
        if not brute_force.compute_rule_statistics(row.text)[-1]
    )
    fingerprints = [
        brute_force.compute_fingerprint(row.text) for row in deduplicated_df.collect()
    ]
    assert sorted(fingerprints) == sorted(
        {brute_force.compute_fingerprint(text) for _, text in EDGE_CASE_DOCS}
    )
    assert (
        to_multiset(decontaminated_df)
        == to_multiset(pseudonymized_df)
        == to_multiset(docs)
    )
    assert to_multiset(encoded_df.selectExpr("doc_id", "n_tokens > 0")) == to_multiset(
        (doc_id, bool(text)) for doc_id, text in EDGE_CASE_DOCS
    )


def test_stages_preserve_schema_of_empty_corpus(spark, tmp_path):
    tokenizer(queries.PIECE_MODEL)
    write_inputs(spark, tmp_path, [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    result_dfs = [
        stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in result_dfs[:-1])
    assert not any(df.count() for df in result_dfs)
