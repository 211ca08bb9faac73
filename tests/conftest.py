import os

import duckdb
import pytest

from riverbed.session import build_session

TABLES = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
    "erp_px_cat_g1v2", "names_by_year", "bike_trips", "yellow_trips", "green_trips",
    "taxi_zones", "landed_messages", "names_by_state", "fhv_trips",
]


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="riverbed-tests")
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_dir(), "odd")


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)
