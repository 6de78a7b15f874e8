import tracemalloc
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import spark_partition_id
from fitloom.models import blocks
from fitloom.models.base import TrainingSet
from tests.brute_force import column

WEIGHTS_SCHEMA = "matrix_name STRING, row_no INT, weights ARRAY<FLOAT>"


@pytest.fixture
def collected(monkeypatch):
    """Record the values collected to the Spark driver across all passes."""
    original_collect = blocks._collect
    collected_values = []

    def collect_and_record(df):
        entries = list(original_collect(df))
        collected_values.extend(values for _, values in entries)
        return entries

    monkeypatch.setattr(blocks, "_collect", collect_and_record)
    return collected_values


def test_blocks_in_each_round_are_balanced_across_cores(spark, frame):
    n_cores = spark.sparkContext.defaultParallelism
    x = np.arange(400 * n_cores)
    with TrainingSet(frame(x=x, y=x % 2), ["x"], "y", classify=True).rounds(
        2, 2 * n_cores + 1
    ) as rounds:
        for round_df in rounds._rounds:
            partition_sizes = [
                size
                for _, size in round_df.groupBy(spark_partition_id()).count().collect()
            ]
            assert sorted(partition_sizes) == [2] * (n_cores - 1) + [3]
