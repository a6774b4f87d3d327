import os

import pytest

from rotorline.operators.domains import Domains
from rotorline.session import build_session
from tests import awkward, samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with DST and a half-hour UTC offset to expose time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.log.level": "OFF",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_dataset(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def domains() -> Domains:
    return Domains(samples.BOUNDS)
