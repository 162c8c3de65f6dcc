import pytest

from fieldpulse.plans import indicators as plans
from tests.support import assert_same, duck, query_sql


@pytest.mark.parametrize("name", ["achievement", "sector_summary"])
def test_matches_sql(spark, sf001, name):
    df = getattr(plans, name)(spark, sf001)
    assert_same(df, duck(sf001), query_sql(name))
