import os

import pytest

from termrank.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = tmp_path_factory.mktemp("checkpoints")
    session = local_session(
        "local[4]",
        shuffle_partitions=4,
        spark__checkpoint__dir=str(checkpoint),
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def rows(df, ndigits=9):
    """Sorted plain tuples of a DataFrame, floats rounded, for order-independent comparison."""

    def norm(v):
        if isinstance(v, float):
            return round(v, ndigits)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        if isinstance(v, dict):
            return tuple(sorted((k, norm(x)) for k, x in v.items()))
        return v

    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)
