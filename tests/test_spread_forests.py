"""Tests for vote aggregation in forests whose subtrees are stored in a distributed table."""

import numpy as np
from numpy.testing import assert_allclose

from fitloom.models.base import TrainingSet
from fitloom.models.trees import forest, spread
from tests.brute_force import column


def test_subtree_groups_emit_far_fewer_vote_rows_than_input_rows(frame, monkeypatch):
    x = np.random.default_rng(0).normal(size=(2000, 3))
    vote_dfs = []
    original_map_batches = spread.map_batches
    learner = forest.RandomForest(8)
    data = TrainingSet(frame(x, y=(x.sum(axis=1) > 0) * 1), "x0,x1,x2", "y", True)
    expected = learner.fit(data).predict(x + 0.1)

    def spy_map_batches(df, function, schema):
        mapped_df = original_map_batches(df, function, schema)
        vote_dfs.extend(
            [mapped_df] if function.func is spread._predict_subtree_groups else []
        )
        return mapped_df

    monkeypatch.setattr(forest, "MAX_COLLECTED_BRANCH_BYTES", 0)
    monkeypatch.setattr(spread, "map_batches", spy_map_batches)
    assert_allclose(
        column(learner.fit(data).transform(frame(x + 0.1)), "probabilities"), expected
    )
    assert 0 < sum(vote_df.count() for vote_df in vote_dfs) < len(x) / 4


def test_votes_are_summed_by_id_across_bucket_boundaries():
    ids = np.array(
        [2**33 + 5, 0, spread.POINTS_PER_BUCKET - 1, spread.POINTS_PER_BUCKET, 2**33]
    )
    sums = np.arange(10.0).reshape(5, 2) * (ids > 0)[:, None]
    batches = spread._to_vote_batch(ids, sums), spread._to_vote_batch(
        ids[:2:-1], sums[:2:-1]
    )
    vote_rows = [batch[i : i + 1] for batch in batches for i in range(len(batch))]
    aggregated = spread._aggregate_votes(
        2,
        spread._to_output_batch,
        sorted(vote_rows, key=lambda row: row["tally"][0].as_py()),
    )
    actual = {
        row["id"]: [row["output_0"], row["output_1"]]
        for batch in aggregated
        for row in batch.to_pylist()
    }
    assert actual == dict(
        zip(ids.tolist(), (sums * [[1], [1], [1], [2], [2]]).tolist())
    )
