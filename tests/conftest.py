import uuid
from itertools import count

import pytest

from fleetflow.operators.reports import ORDER_COLUMNS
from fleetflow.sources.versions import VersionedFolder
from fleetflow.sources.warehouse import Warehouse
from tests.awkward_data import write_edge_case_tables, write_tables
from tests.support import SimulatedCrash, get_data_folder, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("catalog"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def city_dir():
    return get_data_folder("sf0.01")


@pytest.fixture(params=["city_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def raw_trips(spark, awkward_dir):
    return spark.read.parquet(f"{awkward_dir}/raw_trips.parquet")


@pytest.fixture
def route_forecast(spark, awkward_dir):
    return spark.read.parquet(f"{awkward_dir}/route_forecast.parquet")


@pytest.fixture
def zone_routes(spark, awkward_dir):
    return spark.read.parquet(f"{awkward_dir}/zone_routes.parquet")


@pytest.fixture
def stored_orders(spark, awkward_dir):
    return spark.read.parquet(f"{awkward_dir}/stored_orders.parquet").toDF(
        *ORDER_COLUMNS
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that injects a simulated application crash into one table commit.

    The crash occurs after the data files are written. With ``after``, the new version is also
    published before the crash.
    """

    def inject_crash(table: str, skip: int = 0, after: bool = False) -> None:
        original_publish = VersionedFolder.publish
        call_counter = count()

        def publish_with_crash(folder, *args, **kwargs):
            if not folder.location.endswith(f"/{table}") or next(call_counter) != skip:
                return original_publish(folder, *args, **kwargs)
            if after:
                original_publish(folder, *args, **kwargs)
            raise SimulatedCrash(table)

        monkeypatch.setattr(VersionedFolder, "publish", publish_with_crash)

    return inject_crash
