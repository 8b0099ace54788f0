"""Test the corpus queries against their reference SQL, and the pipeline end to end."""

import random
import zlib

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

import corpus_pipeline
from cartwheel.llm import queries
from cartwheel.llm.packing import assemble_sequences
from cartwheel.llm.tokens import get_tokenizer_path
from cartwheel.scratch import materialize
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_texts,
    generate_words,
)
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.boilerplate_lines,
        queries.exact_copies,
        queries.near_copies,
        queries.repeated_passages,
    ],
)
def test_query_matches_reference_sql(spark, data_root, query):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(
            queries.get_expected_sql(query.__name__)
        ).to_arrow_table()
    result = query(spark, str(data_dir)).toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, collect_sorted_rows(expected))


def test_pipeline_stages_filter_deduplicate_and_upsample_documents(spark):
    rng = random.Random(1)
    texts = [generate_words(rng, 150) for _ in range(60)]
    rows = [
        (n, " ".join(words), "xx", f"source {n % 3}") for n, words in enumerate(texts)
    ]
    rows += [
        (100, "12 34"),
        (101, "\n".join(texts[0])),
        (102, " ".join(apply_random_edits(rng, texts[1], 1))),
    ]
    docs_df = original_df = documents(spark, rows + make_edge_case_texts())

    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, materialize(stage(spark, docs_df, "unused"))
        dropped_ids[name] = {
            n
            for n, in collect_sorted_rows(
                previous_df.select("doc_id").subtract(docs_df.select("doc_id"))
            )
        }
        assert docs_df.dtypes == original_df.dtypes
    assert dropped_ids["language_id"] == {None, 100, 9_000, 9_001, 9_002, 9_003}
    assert dropped_ids["exact_dedup"] == {101, 2**63 - 1}
    assert dropped_ids["jaccard_join"] == {102, 9_005, 9_010}

    copy_counts = collect_sorted_rows(docs_df.groupBy("doc_id").count())
    assert {count for _, count in copy_counts} == {1, 2}
    packed_df = corpus_pipeline.pack_into_sequences(spark, docs_df, "unused")
    assert (
        collect_sorted_rows(
            packed_df.filter(col("piece") == 0).groupBy("doc_id").count()
        )
        == copy_counts
    )


def test_packing_stage_token_ids_round_trip_through_sequences(spark):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    texts = [
        " ".join(generate_words(rng, num_words)) for num_words in (0, 5, 90, 200, 900)
    ]
    docs_df = documents(spark, enumerate(texts))
    packed_df = materialize(
        corpus_pipeline.pack_into_sequences(spark, docs_df, "unused")
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )

    restored_ids = [[] for _ in texts]
    for piece in packed_df.orderBy("start").collect():
        ids = np.frombuffer(
            sequences[piece.sequence_id], "<u4", piece.length, 4 * piece.offset
        )
        assert zlib.crc32(ids) == piece.ids_crc32
        restored_ids[piece.doc_id] += ids.tolist()
    assert restored_ids == [
        tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts
    ]


def test_language_stage_predicts_once_without_shuffle(spark):
    rng = random.Random(2)
    rows = [(n, " ".join(generate_words(rng, 30)), "xx") for n in range(20)]
    docs_df = materialize(documents(spark, [*rows, rows[0], (20, None), (21, "1 2")]))
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "unused")
    plan = get_executed_plan(filtered_df)
    assert (
        "Exchange" not in plan and plan.count("predict(") == plan.count("FileScan") == 1
    )
    assert_same_rows(filtered_df.select("doc_id", "text", "lang"), [*rows, rows[0]])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "packed")])
    result_df = spark.read.parquet(str(tmp_path / "packed"))
    assert (
        result_df.columns
        == "doc_id piece start length ids_crc32 sequence_id offset ids".split()
    )
    assert collect_sorted_rows(result_df) == []
