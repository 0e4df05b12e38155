"""Every job with a plain SQL statement returns exactly what the SQL returns."""

from __future__ import annotations

import os

import pytest

from orrery.plans import queries
from orrery.plans.sql_statements import SQL_BY_JOB
from tests.compare import assert_same

SLOW = {"warehouse_incremental_load", "load_fact_sales", "split_rejected_sales", "monthly_sales_summary",
        "warehouse_full_load", "apply_sale_corrections", "customer_history_load", "replay_rejected_sales",
        "withdraw_sales_files", "realign_sales_regions", "load_unknown_members", "active_customer_balance"}
# On the odd rows, chosen product and customer rows break the dimension rules,
# so loading those dimensions must fail there instead of returning rows.
REFUSED_ON_ODD = {"load_dim_product", "load_dim_customer", "warehouse_full_load"}


@pytest.mark.parametrize("name", sorted(SQL_BY_JOB))
def test_matches_sql(spark, sf_small, name):
    assert_same(getattr(queries, name)(spark, sf_small), sf_small, SQL_BY_JOB[name])


@pytest.mark.parametrize("name", sorted(set(SQL_BY_JOB) - SLOW - REFUSED_ON_ODD))
def test_matches_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder")
    assert_same(getattr(queries, name)(spark, folder), folder, SQL_BY_JOB[name])


@pytest.mark.parametrize("name", sorted(REFUSED_ON_ODD))
def test_dimension_load_refuses_rule_breaking_rows(spark, data_root, name):
    from orrery.operators.dimensions import DimensionRuleError

    with pytest.raises(DimensionRuleError):
        getattr(queries, name)(spark, os.path.join(data_root, "odd")).collect()
