import numpy as np
import pytest

from fitloom.errors import InputError
from fitloom.operators import components, joins
from fitloom.operators.rows import union_tables
from tests.brute_force import column


@pytest.mark.parametrize("n_entries", [3, 10**9])
def test_lookup_join_is_null_safe_for_any_table_size(frame, table, n_entries):
    lookup_df = table(
        "code STRING, name STRING", [("a", "first"), (None, "nothing"), ("z", "unused")]
    )
    joined = joins.lookup_join(
        frame(code=["a", None, "b", "a"]), lookup_df, ["code"], n_entries
    )
    assert joined.columns == ["row_id", "code", "name"]
    assert column(joined, "name") == ["first", "nothing", None, "first"]


def test_salted_join_spreads_skewed_key_across_partitions(spark, many_partitions):
    skewed_df = spark.range(30_000).selectExpr(
        "id AS row_id", "IF(id % 2 = 0, 0, id) AS code"
    )
    codes_df = (
        spark.range(30_000).selectExpr("id AS code", "-id AS value").hint("merge")
    )
    joined = (
        joins.salted_join(skewed_df, codes_df, ["code"])
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert len(joined) == 30_000 and (joined.value == -joined.code).all()
    assert joined.task.value_counts().max() < 10_000


def test_align_by_key_flags_presence_on_each_side(table):
    left = table("k INT, a INT", [(1, None), (2, 20)])
    right = table("k INT, b STRING", [(2, "x"), (3, "y")])
    assert sorted(map(tuple, joins.align_by_key(left, right, "k").collect())) == [
        (1, None, None, True, False),
        (2, 20, "x", True, True),
        (3, None, "y", False, True),
    ]
    assert joins.filter_by_keys(left, right, "k").collect() == [(2, 20)]
    with pytest.raises(InputError, match="Both tables"):
        joins.align_by_key(left, left, "k")


def test_union_matches_columns_by_name(table):
    union_df = union_tables(
        table("a INT, b INT", [(1, 2)]), table("b INT, c INT", [(3, 4)])
    )
    assert union_df.collect() == [(1, 2, None), (None, 3, 4)]


@pytest.mark.parametrize("max_task_edges", [120, 10**6])
def test_long_chains_form_one_component_each(frame, monkeypatch, max_task_edges):
    monkeypatch.setattr(components, "MAX_TASK_EDGES", max_task_edges)
    rng = np.random.default_rng(0)
    chains = np.split(rng.permutation(400), [300, 398])
    edges = rng.permutation(
        np.vstack([np.column_stack([chain[:-1], chain[1:]]) for chain in chains])
    )
    actual = components.connected_components(
        frame(a=edges[:, 0], b=edges[:, 1])
    ).toPandas()
    assert sorted(map(sorted, actual.groupby("component").node.agg(list))) == sorted(
        map(sorted, chains)
    )
