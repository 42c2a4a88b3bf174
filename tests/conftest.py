import inspect
import os
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from pathlib import Path

import pytest

from pulseloom.session import build_session, local_settings
from pulseloom.warehouse import Warehouse

JVM_OPTIONS_KEY = "spark.driver.extraJavaOptions"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    base_settings = local_settings(os.cpu_count(), "4g")
    settings = {
        **base_settings,
        # Use only the C1 JIT compiler, which is fastest for the thousands of tiny jobs the tests run.
        JVM_OPTIONS_KEY: f"{base_settings[JVM_OPTIONS_KEY]} -XX:TieredStopAtLevel=1",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        "spark.log.level": "OFF",
    }
    session = build_session(settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def wide_spark(spark):
    """Return a session in a non-UTC time zone, with auto-broadcast disabled to exercise the large-data plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def sessions(spark, wide_spark):
    """Return both Spark sessions, keyed by the data size whose query plans they exercise."""
    return {"small": spark, "large": wide_spark}


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def study_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def write_watchers():
    """Yield a list of hooks called around every write with the warehouse, table, DataFrame and "before" or "after"."""
    original_insert, hooks = Warehouse._insert, []

    def insert_with_hooks(warehouse, statement, table, df, *args):
        for hook in list(hooks):
            hook(warehouse, table, df, "before")
        original_insert(warehouse, statement, table, df, *args)
        for hook in list(hooks):
            hook(warehouse, table, df, "after")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "_insert", insert_with_hooks)
        yield hooks


@pytest.fixture(scope="session")
def stopping(write_watchers):
    """``with stopping(warehouse, table, "before" | "after")`` injects a failure at the first write to ``table``."""

    @contextmanager
    def inject_failure(warehouse, *failure_point):
        def fail_on_match(target_warehouse, table, _, phase):
            if (target_warehouse.database, table, phase) == (
                warehouse.database,
                *failure_point,
            ):
                raise InterruptedError("stopped by the test")

        write_watchers.append(fail_on_match)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
        write_watchers.remove(fail_on_match)

    return inject_failure


@pytest.fixture(scope="session")
def rows_written(write_watchers):
    """``with rows_written(root_dir) as counts`` counts rows written per table by warehouses under ``root_dir``."""

    @contextmanager
    def track_row_counts(root_dir):
        counts = Counter()

        def count_rows(target_warehouse, table, df, phase):
            if phase == "before" and f"{root_dir}/" in f"{target_warehouse.root}/":
                counts[table.name] += df.count()

        write_watchers.append(count_rows)
        yield counts
        write_watchers.remove(count_rows)

    return track_row_counts


@pytest.fixture(scope="module")
def side_by_side(request, spark, tmp_path_factory):
    """Run a module's Spark tests concurrently, since a single test on small data leaves most cores idle.

    Each test still reports its own outcome. Tests that need per-test state other than a temp directory run serially.
    """

    def resolve_test_kwargs(item, param_names):
        test_dir = tmp_path_factory.mktemp("test")
        per_test_args = {"tmp_path": test_dir} | (
            item.callspec.params if hasattr(item, "callspec") else {}
        )
        if "warehouse" in param_names:
            per_test_args["warehouse"] = Warehouse(spark, str(test_dir / "warehouse"))
        return {
            name: (
                per_test_args[name]
                if name in per_test_args
                else request.getfixturevalue(name)
            )
            for name in param_names
        }

    with ThreadPoolExecutor(6) as pool:
        for item in (
            item for item in request.session.items if item.module is request.module
        ):
            param_names = inspect.signature(item.function).parameters.keys()
            if param_names & {
                "spark",
                "wide_spark",
                "sessions",
                "warehouse",
            } and not param_names & {"caplog", "capsys"}:
                future = pool.submit(
                    item.function, **resolve_test_kwargs(item, param_names)
                )
                item.obj = wraps(item.function)(
                    lambda future=future, **_: future.result()
                )
        yield
        pool.shutdown(cancel_futures=True)
