"""Test the built-in reports against their reference SQL and the full pipeline on synthetic cases."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from demandlab.llm import frames, queries
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    sort_rows,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)

STATEMENTS = {
    queries.texts_without_boilerplate: queries.TEXTS_WITHOUT_BOILERPLATE_SQL,
    queries.exact_copies: queries.EXACT_COPIES_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
    queries.benchmark_overlap: queries.BENCHMARK_OVERLAP_SQL,
}
SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        **dict.fromkeys(["text", "source", *CONFLICTING_COLUMNS], "string"),
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string"},
}


def write_data_dir(output_dir, **tables):
    """Write the tables as Parquet. Omitted tables are empty; omitted trailing columns are null."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("report", STATEMENTS, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, data_dir, report):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = connection.sql(STATEMENTS[report])
        actual_df = report(spark, data_dir)
        assert actual_df.columns == expected.columns
        assert sort_rows(actual_df) == sort_rows(expected.fetchall())


@pytest.mark.parametrize(
    "report",
    [
        corpus_pipeline.run,
        queries.balanced_shards,
        queries.texts_without_boilerplate,
        queries.url_verdicts,
    ],
    ids=lambda report: report.__name__,
)
def test_empty_tables_produce_no_rows(spark, tmp_path, report):
    assert report(spark, write_data_dir(tmp_path)).collect() == []


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    clean = [(i, generate_text(100 + i, 150)) for i in range(120)]
    # Deliberately corrupted synthetic text.
    low_quality = [
        (200 + i, generate_text(300 + i, 150).replace(" ", "### ")) for i in range(40)
    ]
    exact_duplicates = [
        (300, clean[0][1].replace(" ", "\n ")),
        (None, clean[1][1]),
        clean[2],
    ]
    near_duplicates = [
        (400, apply_random_edits(clean[3][1], 0, 2)),
        (401, apply_random_edits(clean[3][1], 1, 1)),
    ]
    contaminated = [(500, f"{generate_text(400, 90)} {generate_text(401, 12)}")]
    edge_cases = [(None, generate_text(402, 150)), (600, generate_text(403, 30_000))]
    blank = make_edge_case_rows(700)[:4]
    input_dir = write_data_dir(
        tmp_path,
        documents=clean
        + low_quality
        + exact_duplicates
        + near_duplicates
        + contaminated
        + edge_cases
        + blank,
        labels=[(i, 1) for i, _ in clean] + [(i, 0) for i, _ in low_quality + blank],
        benchmark=[(1, generate_text(401, 40))],
    )
    docs_df = queries.read_table(spark, input_dir, "documents")
    expected = (
        clean
        + low_quality
        + exact_duplicates
        + near_duplicates
        + contaminated
        + edge_cases
        + blank
    )
    for (_, stage), dropped_rows in zip(
        corpus_pipeline.STAGES,
        [low_quality + blank, exact_duplicates, near_duplicates, contaminated],
    ):
        filtered_df = frames.stored(stage(spark, docs_df, input_dir))
        for row in dropped_rows:
            expected.remove(row)
        assert filtered_df.schema == docs_df.schema
        assert sort_rows(filtered_df.select("doc_id", "text")) == sort_rows(expected)
        docs_df = filtered_df
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir)
    assert sort_rows(packed_df.filter("start = 0").select("doc_id")) == sort_rows(
        row[:1] for row in expected
    )
