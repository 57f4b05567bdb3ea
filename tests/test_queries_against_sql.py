"""Compare each query that has a reference SQL statement against it, on the sample and edge-case datasets."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from cardwarden.registry import PACKAGES, discover_queries
from tests.support.compare import assert_matches_sql, connect


def find_queries_with_sql():
    for package in PACKAGES:
        if find_spec(f"cardwarden.{package}.sql"):
            statements = vars(import_module(f"cardwarden.{package}.sql"))
            for name, query in discover_queries(package).items():
                if name.upper() in statements:
                    yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize("bank", ["hostile_dir", "sample_dir"])
@pytest.mark.parametrize(("query", "sql"), list(find_queries_with_sql()))
def test_query_matches_reference_sql(spark, request, bank, query, sql):
    data_dir = request.getfixturevalue(bank)
    assert assert_matches_sql(query(spark, data_dir), connect(data_dir), sql) > 0
