import os
from pathlib import Path

import pytest

from tests.support.awkward_rows import write_edge_case_tables
from tests.support.brute_force import Model
from tests.support.samples import LEXICON, SECRET
from understudy.jobs.settings import SECRET_VARIABLE, Settings
from understudy.session import build_session

# The suite runs hundreds of tiny jobs dominated by planning, which the optimizing JIT only slows.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "understudy-tests",
        **{
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={folder}",
            "spark.buffer.pageSize": "2m",
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def secret_in_environment():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(SECRET_VARIABLE, SECRET)
        yield


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(data_dir, tmp_path_factory):
    """Path to the TEST_TABLES dataset if set, else the smallest help-desk one plus edge cases."""
    if "TEST_TABLES" in os.environ:
        return str(data_dir / os.environ["TEST_TABLES"])
    target = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_dir / "sf0.001", target)
    return str(target)


@pytest.fixture(scope="session")
def model(folder):
    return Model(folder, SECRET)


@pytest.fixture(scope="session")
def settings():
    return Settings(SECRET, LEXICON)


@pytest.fixture(scope="session")
def pseudonyms(settings):
    return settings.pseudonyms


@pytest.fixture
def calls_of(monkeypatch):
    """Provide a call-through spy that returns a list recording the arguments of each call."""

    def spy(owner, name):
        calls, original = [], getattr(owner, name)
        monkeypatch.setattr(
            owner, name, lambda *args: calls.append(args) or original(*args)
        )
        return calls

    return spy
