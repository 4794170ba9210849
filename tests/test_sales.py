"""Sales jobs against reference SQL."""

from __future__ import annotations

import os

import pytest

from shopspark.operators import sales
from tests.conftest import assert_same_rows, duck_rows, spark_rows

JOBS = [(sales.run_sales_report, sales.SALES_REPORT_SQL), (sales.run_view_conversion, sales.VIEW_CONVERSION_SQL),
        (sales.run_bought_together, sales.BOUGHT_TOGETHER_SQL),
        (sales.run_buyer_cohorts, sales.BUYER_COHORTS_SQL)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize(("job", "sql"), JOBS, ids=["sales_report", "view_conversion", "bought_together", "buyer_cohorts"])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    location = os.path.join(data_root, scale)
    expected = duck_rows(location, sql)
    assert expected
    assert_same_rows(spark_rows(job(spark, location)), expected)
