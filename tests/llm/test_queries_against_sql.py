"""Test queries against their SQL equivalents on generated and edge-case documents."""

from collections import Counter

import pytest
from pyspark.sql.types import StructType

from cellferry.llm import queries, queries_sql
from tests.helpers import read_rows, collect_rows, run_sql, write_rows
from tests.llm.corpus import with_edge_case_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.substring_dedup, queries_sql.WORDS_OUTSIDE_RECURRING_PASSAGES),
        (queries.quality_rules, queries_sql.BASE_QUALITY_COUNTS),
    ],
    ids=["substring_dedup", "quality_rules"],
)
def test_query_matches_reference_sql(spark, data_dir, tmp_path, query, statement):
    texts = [row["text"] for row in read_rows(data_dir, "documents")] + [
        "a\n \na\r\n \na\nb c\nd b\nc d <#>"
    ]
    write_rows(
        tmp_path / "documents.parquet",
        with_edge_case_rows(texts),
        StructType.fromDDL("doc_id long, text string"),
    )
    columns, expected_rows = run_sql(str(tmp_path), statement)
    assert collect_rows(query(spark, str(tmp_path)).select(columns)) == Counter(
        expected_rows
    )
