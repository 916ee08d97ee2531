"""Test that corpus queries expressible in SQL exactly match their SQL specifications."""

from collections import Counter

import duckdb
import pytest

from listenlake.llm import queries
from listenlake.specification import build_specification_sql
from tests.builders import collect_rows


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.repeated_passages])
def test_query_matches_sql_specification(spark, sample_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(build_specification_sql(query.__name__))
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert Counter(collect_rows(result_df)) == Counter(expected.fetchall())
