"""Compare every plan that has an exact result with its DuckDB reference query."""

import pytest

from tests.compare import PLANS, get_reference_sql


@pytest.mark.parametrize(
    "plan_name", [name for name in PLANS if get_reference_sql(name)]
)
@pytest.mark.parametrize("shop", ["odd", "sample", "empty"])
def test_plan_matches_reference_sql(plan_comparisons, plan_name, shop):
    plan_comparisons[plan_name, shop].result()
