"""Every query that has reference SQL returns exactly the rows DuckDB computes."""

import pytest

from tests.helpers import assert_same
from usagelens.plans import catalog, reference_sql


@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(catalog, name)(spark, sf001)
    assert_same(df, reference_sql.load(name), sf001)
