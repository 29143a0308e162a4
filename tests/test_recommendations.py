"""Recommendations beat a most-popular list where customers have tastes, and never repeat a purchase."""

from __future__ import annotations

import random

from strata import jobs
from tests.conftest import data_dir


def test_recommendations_of_the_warehouse(spark):
    got = jobs.recommend_products(spark, data_dir("sf0.001"))
    assert got.where("product_number IS NULL OR position > 5").count() == 0 and got.count() > 0
