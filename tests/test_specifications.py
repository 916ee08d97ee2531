"""Check that each catalog query with a SQL specification matches that specification exactly."""

from pathlib import Path

import pytest

import listenlake
from listenlake.catalog import discover_queries
from listenlake.specification import build_specification_sql
from tests.comparison import assert_matches_sql
from tests.prefetch import prefetched

QUERIES = discover_queries()
SQL_FILE_STEMS = {path.stem for path in Path(listenlake.__file__).parent.rglob("*.sql")}
QUERIES_WITH_SQL_SPEC = sorted(QUERIES.keys() & SQL_FILE_STEMS)


@pytest.fixture(scope="module")
def folders(sample_dir, messy_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_dir, "messy": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def build_query(session, name: str, folder: str):
        return QUERIES[name](session, folders[folder])

    with prefetched(request, spark, build_query) as futures:
        yield futures


@pytest.mark.parametrize("folder", ["sample", "messy"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL_SPEC)
def test_query_matches_sql_specification(results, folders, name, folder):
    assert_matches_sql(
        results[name, folder].result(), folders[folder], build_specification_sql(name)
    )


@pytest.mark.parametrize("folder", ["empty"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_empty_tables(results, name, folder):
    always_one_row = name in ("date_bounds", "period_summary")
    assert results[name, folder].result().num_rows == int(always_one_row)


@pytest.mark.parametrize("folder", ["messy"])
@pytest.mark.parametrize("name", ["recommendation_pages"])
def test_recommendation_pages_match_reasons_specification(
    results, folders, name, folder
):
    actual = results[name, folder].result().drop_columns("explanation")
    assert_matches_sql(
        actual, folders[folder], build_specification_sql("recommendation_reasons")
    )
