"""A pytest plugin that runs independent tests in parallel.

A Spark job on a few rows leaves most cores idle. Tests that depend only on their parameters, shared
fixtures and their own temporary files are therefore submitted to a thread pool up front, and their
results are reported in test order. All other tests, such as those that monkeypatch, run serially
afterwards.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

NUM_THREADS = 6
SHARED_FIXTURES = {"spark", "data"}

# Fixtures that only write under the test's own ``tmp_path`` and need no teardown.
FILE_FIXTURES = {"tmp_path", "store", "roads", "labels", "files"}


class ParallelTestRunner:
    def __init__(self):
        self._pool = ThreadPoolExecutor(NUM_THREADS)
        self._started = {}

    def pytest_collection_modifyitems(self, items):
        items.sort(key=lambda test: not _is_independent(test))

    @pytest.hookimpl(tryfirst=True)
    def pytest_pyfunc_call(self, pyfuncitem):
        if not _is_independent(pyfuncitem):
            return None
        if not self._started:
            shared_fixtures = {
                name: pyfuncitem.funcargs[name] for name in SHARED_FIXTURES
            }
            tmp_path_factory = pyfuncitem.funcargs["tmp_path_factory"]
            for test in filter(_is_independent, pyfuncitem.session.items):
                resolved_args = shared_fixtures | _get_direct_params(test)
                if "tmp_path" in test.fixturenames:
                    resolved_args["tmp_path"] = tmp_path_factory.mktemp("test")
                self._started[test] = self._pool.submit(
                    _call_with_fixtures, test.obj, test.module, resolved_args
                )
        self._started[pyfuncitem].result()
        return True

    def pytest_itemcollected(self, item):
        if _is_independent(item):
            required_fixtures = {*SHARED_FIXTURES, "tmp_path_factory"}
            item.fixturenames.extend(required_fixtures.difference(item.fixturenames))

    def pytest_sessionfinish(self):
        self._pool.shutdown(cancel_futures=True)


def _is_independent(test):
    return (
        _get_argument_names(test.obj)
        <= SHARED_FIXTURES | FILE_FIXTURES | _get_direct_params(test).keys()
    )


def _get_argument_names(function):
    return set(inspect.signature(function).parameters)


def _call_with_fixtures(function, module, known):
    """Call a test or fixture, first resolving any fixtures missing from ``known`` from ``module``."""
    for name in _get_argument_names(function):
        if name not in known:
            known[name] = _call_with_fixtures(
                inspect.unwrap(getattr(module, name)), module, known
            )
    return function(**{name: known[name] for name in _get_argument_names(function)})


def _get_direct_params(test):
    """Return the arguments that ``parametrize`` passes to the test, excluding fixture parameters."""
    names = [
        name
        for mark in test.iter_markers("parametrize")
        for name in mark.args[0].split(", ")
    ]
    return {name: test.callspec.params[name] for name in names}
