"""Tests that jobs with a reference SQL statement return exactly the same rows as that statement."""

import pytest

from broadsheet.cli import jobs
from tests.support.oracle import DuckDBOracle, assert_same_rows


@pytest.mark.parametrize(
    "name", ["rank_documents", "matching_articles", "rank_results", "remove_stopwords"]
)
def test_job_matches_reference_sql_without_broadcast(
    spark, small_folder, as_if_large, name
):
    assert_same_rows(
        jobs()[name](spark, small_folder).toArrow(),
        DuckDBOracle(small_folder).table(name),
    )
