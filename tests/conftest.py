from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelkin.queries.catalog import discover_queries
from tests import support, world


def pytest_collection_modifyitems(items):
    items.sort(
        key=lambda item: [
            item.get_closest_marker(name) is not None
            for name in ("runs_alone", "runs_ahead")
        ]
    )


@pytest.fixture(scope="session", autouse=True)
def query_results(request):
    """Run the queries for ``runs_ahead`` tests in the background, since small queries leave most cores idle."""
    queries = discover_queries()
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.get_closest_marker("runs_ahead")
    ]
    with ThreadPoolExecutor(3) as pool:

        def submit_query(name: str, session: str, folder: str):
            args = request.getfixturevalue(session), request.getfixturevalue(folder)
            return (name, session, folder), pool.submit(
                lambda: queries[name](*args).toArrow()
            )

        yield dict(submit_query(**case) for case in cases)
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def spark():
    return support.start_session()


@pytest.fixture(scope="session")
def tight(spark):
    """A second session with a non-UTC time zone and low size limits that force the large-table code paths."""
    return support.create_session_with_conf(
        spark, {**support.TIGHT_LIMITS, "spark.sql.session.timeZone": "Asia/Kathmandu"}
    )


@pytest.fixture(params=["spark", "tight"])
def either(request):
    """Parametrize a test over the default and low-limit sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_tables():
    return world.generate_edge_case_tables()


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory):
    return world.write_data_folder(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return world.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_dir():
    return support.get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return support.get_data_dir("sf0.01")
