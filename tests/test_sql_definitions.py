"""Test that every query with a SQL definition returns the same rows as that SQL."""

import pytest

from reelmill.cli import REPORTS
from reelmill.sql_definitions import get_sql_definition
from tests.support import assert_matches_sql

REPORTS_WITH_SQL = [
    name for name, query in REPORTS.items() if get_sql_definition(query)
]


def assert_report_matches_sql(spark, report_name, data_dir):
    query = REPORTS[report_name]
    assert_matches_sql(query(spark, data_dir), data_dir, get_sql_definition(query))


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_site_data(spark, site_dir, name):
    assert_report_matches_sql(spark, name, site_dir)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_edge_cases_with_hot_keys(
    spark, awkward_dir, everything_hot, name
):
    assert_report_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_report_handles_empty_tables(spark, empty_dir, name):
    if name in REPORTS_WITH_SQL:
        assert_report_matches_sql(spark, name, empty_dir)
    else:
        assert REPORTS[name](spark, empty_dir).collect() == []
