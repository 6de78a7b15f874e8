"""Tests for row numbering, running totals, quantiles, sampling and dataset splits."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import expr, lit

from fitloom.errors import InputError
from fitloom.operators import quantiles, rows, splitting
from fitloom.operators.ranking import number_rows, with_running_totals
from tests.brute_force import column

pytestmark = pytest.mark.usefixtures("many_partitions")
RNG = np.random.default_rng(0)


def test_numbers_rows_per_group_across_range_partitions(frame):
    pdf = pd.DataFrame(
        {
            "value": RNG.permutation(500),
            "kind": RNG.choice([0, 1, 3], 500, p=[0.8, 0.1, 0.1]).astype("int32"),
        }
    )
    numbered = number_rows(frame(**pdf), ["value"], section="kind", weight="value")
    assert (
        column(numbered.rows, "position")
        == (pdf.groupby("kind").value.rank() - 1).tolist()
    )
    assert numbered.sizes == pdf.kind.value_counts().to_dict()
    assert numbered.weights == pdf.groupby("kind").value.sum().to_dict()


def test_running_totals_carry_across_partitions_for_skewed_group(frame):
    pdf = pd.DataFrame(
        {
            "owner": RNG.choice(
                ["hot", None, *"abcdef"], 400, p=[0.6, 0.1] + [0.05] * 6
            ),
            "n": RNG.integers(9, size=400),
        }
    )
    actual = (
        with_running_totals(frame(**pdf), ["owner"], "row_id", ["n"])
        .toPandas()
        .sort_values("row_id")
    )
    groups = pdf.groupby("owner", dropna=False).n
    assert (
        actual.n_so_far.tolist() == groups.cumsum().tolist()
        and actual.n_total.tolist() == groups.transform("sum").tolist()
    )


@pytest.mark.parametrize("n_rows", [1, 2, 7, 20_001])
def test_quantiles_are_exact(frame, n_rows):
    x = np.column_stack(
        [RNG.lognormal(size=n_rows), RNG.integers(3, size=n_rows), np.full(n_rows, 0.1)]
    )
    levels = [0, 0.05, 0.25, 0.5, 0.95, 1]
    actual = quantiles.quantiles(frame(x), ["x0", "x1", "x2", lit(None)], levels)
    assert_allclose(actual[:3], np.quantile(x, levels, axis=0).T, rtol=1e-14)
    assert actual[2] == [0.1] * 6 and actual[3] == [None] * 6


def test_quantiles_are_exact_when_candidates_exceed_collect_limit(frame, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_COLLECTED_VALUES", 0)
    x = np.column_stack(
        [RNG.normal(size=30_000), RNG.normal(size=30_000) * (RNG.random(30_000) < 0.6)]
    )
    assert_allclose(
        quantiles.quantiles(frame(x), ["x0", "x1"], [0.25, 0.5]),
        np.quantile(x, [0.25, 0.5], axis=0).T,
        rtol=1e-14,
    )


@pytest.mark.parametrize(("n_rows", "count"), [(1, 1), (9, 9), (5000, 37)])
def test_evenly_spaced_quantiles_are_exact(frame, n_rows, count):
    x = np.column_stack([RNG.normal(size=n_rows), RNG.integers(5, size=n_rows)])
    actual = quantiles.evenly_spaced_quantiles(frame(x), ["x0", "x1"], n_rows, count)
    assert_allclose(
        actual, np.quantile(x, np.linspace(0, 1, count), axis=0).T, atol=1e-12
    )


def test_group_medians_are_exact(frame):
    pdf = pd.DataFrame(
        {"owner": RNG.geometric(0.4, 600), "x": RNG.integers(200, size=600) / 4}
    )
    medians_df = quantiles.grouped_median(frame(**pdf), ["owner"], "x", "median")
    assert dict(medians_df.collect()) == pdf.groupby("owner").x.median().to_dict()


@pytest.mark.parametrize("max_top_rows", [0, 1000])
def test_selects_rows_by_position_not_by_key(spark, monkeypatch, max_top_rows):
    monkeypatch.setattr(rows, "MAX_TOP_ROWS", max_top_rows)
    keys_df = spark.range(300, 0, -3).toDF("row_id")
    assert sorted(
        map(
            tuple,
            rows.select_rows_by_position(
                keys_df, [range(2), range(10, 13), 99, 500]
            ).collect(),
        )
    ) == [(3 + 3 * position, position) for position in (0, 1, 10, 11, 12, 99)]


@pytest.mark.parametrize(
    "draw", [rows.sample_without_replacement, rows.sample_with_replacement]
)
def test_samples_depend_on_seed_not_partitioning(spark, draw):
    df = spark.range(1000).toDF("row_id")
    sample = sorted(draw(df, 50, seed=1).collect())
    assert sorted(row.draw_no for row in sample) == list(range(50))
    assert (
        sample
        == sorted(draw(df.repartition(3), 50, seed=1).collect())
        != sorted(draw(df, 50, seed=2).collect())
    )
    assert draw(df.where("false"), 5).collect() == []


def test_oversized_sample_returns_all_rows_or_resamples_uniformly(spark):
    df = spark.range(4).toDF("row_id")
    assert rows.sample_without_replacement(df, 10).count() == 4
    counts = np.bincount(
        [row.row_id for row in rows.sample_with_replacement(df, 2000).collect()]
    )
    assert counts.sum() == 2000 and counts.min() > 420


@pytest.mark.parametrize(
    ("n_rows", "sizes"),
    [(0, {}), (1, {"test": 1}), (103, {"train": 72, "test": 21, "validation": 10})],
)
def test_splits_have_exact_sizes(spark, n_rows, sizes):
    split_df = splitting.split_exactly(
        spark.range(n_rows).toDF("row_id"), 0.7, 0.2, 0.1
    )
    assert dict(split_df.groupBy("split_name").count().collect()) == sizes


def test_hash_ties_at_split_boundary_are_broken_by_key(spark, monkeypatch):
    monkeypatch.setattr(splitting, "shuffle_rank", lambda key, seed: expr(f"{key} % 2"))
    split_df = splitting.split_exactly(spark.range(10).toDF("row_id"), 0.7, 0.3)
    assert sorted(
        row.row_id for row in split_df.where("split_name = 'test'").collect()
    ) == [5, 7, 9]


def test_split_fractions_must_sum_to_one(spark):
    with pytest.raises(InputError):
        splitting.split_exactly(spark.range(3).toDF("row_id"), 0.7, 0.2)
    with pytest.raises(InputError):
        splitting.Holdout(0.9, validation_share=0.2)


def test_holdout_assigns_each_row_to_exactly_one_split(spark):
    holdout = splitting.Holdout(0.6, validation_share=0.1)
    split_flags = np.array(
        spark.range(4000)
        .toDF("row_id")
        .select(holdout.is_train, holdout.is_test, holdout.is_validation)
        .collect()
    )
    assert (split_flags.sum(axis=1) == 1).all()
    assert_allclose(split_flags.mean(axis=0), [0.6, 0.3, 0.1], atol=0.03)


def test_stratified_folds_are_assigned_round_robin_per_class(frame):
    labels = pd.Series(RNG.choice(["a", "b", "c"], 200, p=[0.7, 0.2, 0.1]))
    assert (
        column(
            splitting.assign_stratified_folds(frame(label=labels), "label", 5), "fold"
        )
        == (labels.groupby(labels).cumcount() % 5).tolist()
    )
