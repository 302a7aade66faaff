"""Every query that has a SQL spec must return exactly the same rows as that spec."""

import pytest

from ladderlog.catalog import get_all_queries
from ladderlog.sql_specs import list_spec_names, load_sql_spec
from tests.support import assert_same_rows, run_sql

QUERIES = get_all_queries()
QUERIES_WITH_SPECS = sorted(list_spec_names() & set(QUERIES))


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_matches_sql_spec_on_season_data(spark, season_dir, name):
    assert_same_rows(
        QUERIES[name](spark, season_dir), run_sql(load_sql_spec(name), season_dir)
    )


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_matches_sql_spec_on_edge_cases_with_split_groups(spark, awkward_dir, name):
    expected = run_sql(load_sql_spec(name), awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)
