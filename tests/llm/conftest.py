from collections.abc import Iterator

import pytest

from wiretally.session import temporary_conf


@pytest.fixture(scope="module")
def spark(spark) -> Iterator:
    """Use fewer shuffle partitions to speed up these jobs, which have many small stages."""
    with temporary_conf(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield spark
