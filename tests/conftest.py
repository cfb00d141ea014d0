import inspect
import os
from collections import defaultdict
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from ciranda.session import build_session
from ciranda.sources.store import Store
from tests.support.comparing import values
from tests.support.crashes import CrashInjector
from tests.support.extracts import ExtractsBuilder
from tests.support.generated import fill_random_extracts
from tests.support.sessions import CLUSTER_LIKE_CONF, create_session

_STARTUP_FUTURE_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def cluster_like(spark):
    return create_session(spark, CLUSTER_LIKE_CONF)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample extracts for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def dirty(tmp_path_factory) -> str:
    return fill_random_extracts(
        ExtractsBuilder(tmp_path_factory.mktemp("dirty")), seed=7
    ).write()


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return ExtractsBuilder(tmp_path_factory.mktemp("empty")).write()


@pytest.fixture(scope="session")
def crashes():
    injector = CrashInjector()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "publish", injector.around(Store.publish))
        yield injector


@pytest.fixture(scope="session")
def writes():
    """Record the last DataFrame written to each store table, for Spark sessions registered in the yielded dict."""
    original_write = Store._write_files
    writes_by_session = defaultdict(dict)

    def record_write(store, name, df, partition_by):
        if store.spark in writes_by_session:
            writes_by_session[store.spark][name] = df
        return original_write(store, name, df, partition_by)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "_write_files", record_write)
        yield writes_by_session


@pytest.fixture
def extracts(tmp_path) -> ExtractsBuilder:
    """Return an empty extracts builder for the test to populate."""
    return ExtractsBuilder(tmp_path / "extracts")


@pytest.fixture
def output(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture(scope="session", autouse=True)
def start_side_by_side_tests(request, tmp_path_factory):
    """Run tests marked ``side_by_side`` concurrently in a thread pool; each test call then waits for its own result.

    A small Spark job leaves most cores idle, so this makes the suite several times faster. A marked
    test may use its parameters, session-scoped fixtures, ``extracts`` and ``output``.
    """

    def resolve_arguments(item: pytest.Function) -> dict:
        case_dir = tmp_path_factory.mktemp("case")
        case_args = {
            "extracts": ExtractsBuilder(case_dir / "extracts"),
            "output": str(case_dir / "output"),
        }
        case_args |= item.callspec.params if hasattr(item, "callspec") else {}
        names = inspect.signature(item.function).parameters
        return {
            name: (
                case_args[name] if name in case_args else request.getfixturevalue(name)
            )
            for name in names
        }

    marked_items = [
        item
        for item in request.session.items
        if item.get_closest_marker("side_by_side")
    ]
    cases = {
        item: resolve_arguments(item)
        for item in marked_items
        if _STARTUP_FUTURE_KEY not in item.stash
    }
    pool = ThreadPoolExecutor(min(os.cpu_count(), 8))
    for item, kwargs in cases.items():
        item.stash[_STARTUP_FUTURE_KEY] = pool.submit(item.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    if _STARTUP_FUTURE_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_STARTUP_FUTURE_KEY].result()
    return True
