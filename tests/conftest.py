"""Shared fixtures: one local Spark session and DuckDB views over the feeds."""

from __future__ import annotations

import os
import tempfile

import pytest

from strata.session import build_session, checkpoint_dir

FEED_TABLES = ["crm_cust_info", "crm_prd_info", "crm_sales_info", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]


def data_dir(name: str) -> str:
    """A folder of the test tables (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="strata-test-warehouse-")
    session = build_session(
        "local[4]",
        app_name="strata-tests",
        shuffle_partitions=8,
        extra_conf={"spark.sql.warehouse.dir": warehouse},
    )
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(session, tempfile.mkdtemp(prefix="strata-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return data_dir("odd")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="strata-test-")
