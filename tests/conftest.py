import math
import os
import tempfile

import pytest

from kubecast.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    # Tests own their checkpoint folder; a real cluster names a shared one.
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kubecast-test-ck-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture
def circling_series():
    """(seconds, bytes) of a container's memory, made up, with two rows at each of two instants."""
    pages = [817, 819, 820, 820, 822, 822, 822, 822, 823, 823, 825, 825, 825, 827, 828, 829,
             830, 832, 832, 832, 832, 834, 834, 836, 836, 838, 839, 840, 840, 842, 842, 843]
    return [30.0 * i for i in (*range(9), 8, 9, 10, 10, *range(11, 30))], [4096.0 * p for p in pages]


@pytest.fixture
def almost_straight_series():
    """(seconds, threads) of a container, made up, with two rows at some instants and hardly any noise."""
    at = [0, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9, 10, 10, 11, 12, 13, 14, 15, 16, 17, 18, 18, 19, 20]
    threads = [1002, 1004, 1004, 1005, 1006, 1008, 1008, 1009, 1009, 1010, 1011, 1012, 1012, 1013, 1014, 1016, 1017, 1019, 1019, 1020, 1021, 1021, 1021, 1023]
    return [30.0 * i for i in at], [float(v) for v in threads]


def canon(value):
    """Comparable form of a result cell: NaN as text, floats rounded, nested values as tuples."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return str(value)
        return round(value, 6) if abs(value) < 1e6 else float(f"{value:.9e}")
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value.asDict().values())
    return value


def canon_rows(rows):
    return sorted((tuple(canon(v) for v in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))
