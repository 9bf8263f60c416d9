"""Use few partitions: the test corpora are tiny, so more would only add task overhead."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.leafNodeDefaultParallelism": "2",
        }
    )
