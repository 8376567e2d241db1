"""Tests for the predefined queries and the corpus pipeline on sample and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from frostline.frames import create_small_df
from frostline.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.samples import assert_columns_preserved, documents, generate_text
from tests.support import assert_same_rows, rows

QUERIES = [
    corpus_pipeline.run,
    queries.substring_dedup,
    queries.line_dedup,
    queries.sequence_packing,
    queries.url_verdicts,
    queries.jaccard_join,
    queries.quality_resampling,
    queries.source_mixing,
    queries.embedding_dedup,
    queries.exact_dedup,
]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.exact_dedup, queries_sql.EXACT_DEDUP, id="exact_dedup"),
        pytest.param(queries.jaccard_join, queries_sql.JACCARD_JOIN, id="jaccard_join"),
    ],
)
def test_query_matches_reference_sql(spark, test_data, query, sql):
    data_dir = test_data / "sf0.001"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/documents.parquet')"
        )
        assert_same_rows(
            query(spark, str(data_dir)).toArrow(), connection.sql(sql).to_arrow_table()
        )


def test_empty_tables_return_empty_results(spark, test_data, tmp_path):
    for name in ("documents", "embeddings", "pages", "labels"):
        schema = pq.read_schema(test_data / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda query: query(spark, str(tmp_path)).collect(), QUERIES)
        ) == [[]] * len(QUERIES)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(12)
    texts = {
        doc_id: f"{generate_text(rng, 60)}\n{generate_text(rng, 60)}"
        for doc_id in range(60)
    } | {60: generate_text(rng, 20_000)}
    records = [
        (doc_id, text, ["a", "b", None][doc_id % 3]) for doc_id, text in texts.items()
    ]
    # Deliberately corrupted, low-quality documents.
    records += [
        (100 + i, generate_text(rng, 60).upper().replace(" ", "!!! "), "a")
        for i in range(20)
    ]
    records += [(200, texts[0], "a"), (201, texts[1].replace("\n", " "), "a")]
    records += [records[2], (None, generate_text(rng, 90), "b")]
    records += [(300 + i, [None, ""][i % 2], None) for i in range(8)]
    labels = [
        (doc_id, int(doc_id < 100))
        for doc_id in [*range(61), *range(100, 120), *range(300, 308)]
    ]
    create_small_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    stage_dfs = [documents(spark, records)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], str(tmp_path)).write.parquet(str(tmp_path / name))
        stage_dfs.append(spark.read.parquet(str(tmp_path / name)))
    for df in stage_dfs[1:-1]:
        assert_columns_preserved(df, stage_dfs[0])

    selected, filtered, deduplicated, mixed = (
        rows(df, "doc_id", "text") for df in stage_dfs[1:-1]
    )
    remaining_low_quality_ids = [
        doc_id for doc_id, _ in selected if doc_id in range(100, 120)
    ]
    assert len(remaining_low_quality_ids) < 5
    assert [doc_id for doc_id, _ in selected] == [
        None,
        *sorted([*texts, 2]),
        *remaining_low_quality_ids,
        200,
        201,
    ]
    assert filtered == [row for row in selected if row[0] != 200]
    assert [doc_id for doc_id, _ in deduplicated] == [
        None,
        *texts,
        *remaining_low_quality_ids,
    ]
    n_words = [
        sum(len(brute_force.split_words(text)) for _, text in stage_rows)
        for stage_rows in (deduplicated, mixed)
    ]
    assert mixed != deduplicated and n_words[1] == pytest.approx(n_words[0], abs=2)
    assert rows(stage_dfs[-1].filter("start = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in mixed
    ]
