import duckdb
import pytest

from tests.llm.corpus import row_multiset
from viewtally.jobs import load_reference_sql
from viewtally.llm.queries import kept_lines, quality_verdicts


@pytest.mark.parametrize("query", [kept_lines, quality_verdicts])
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(load_reference_sql(query)).fetchall()
    assert row_multiset(query(spark, sample_dir).collect()) == row_multiset(expected)
