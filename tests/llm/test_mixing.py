import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from fitloom.errors import InputError
from fitloom.llm.mixing import (
    STRATA_PER_DOUBLING,
    apply_mix,
    plan_mix,
    compute_source_targets,
)
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, rows_of

WEIGHTS = {"hot": 1, "warm": 2, "tiny": 3, None: 1}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = (
        ["hot"] * 1500
        + ["warm"] * 500
        + [None] * 400
        + ["tiny"] * 20
        + ["unwanted"] * 50
    )
    return [
        (doc_id, "word " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def plan(documents, rows):
    row_hash = xxhash64(lit("pareto"), lit(42), "doc_id", "content")
    plan_df = plan_mix(documents(rows), WEIGHTS).withColumn(
        "draw", shiftrightunsigned(row_hash, 11) / 2.0**53
    )
    return plan_df.toPandas().sort_values("doc_id")


def test_targets_are_capped_and_excess_is_redistributed(table):
    sources = table(
        "source_size BIGINT, weight DOUBLE",
        [(10, 5.0), (100, 3.0), (890, 2.0), (0, 1.0), (50, 0.0)],
    )
    assert [
        row.target for row in compute_source_targets(sources, 1000, 3).collect()
    ] == pytest.approx([30, 300, 670, 0, 0])
    assert [
        row.target for row in compute_source_targets(sources, 9999, 3).collect()
    ] == [30, 300, 2670, 0, 0]
    with pytest.raises(InputError):
        compute_source_targets(
            sources.selectExpr("source_size", "-weight AS weight"), 1, 3
        )


def test_sampled_size_per_source_is_close_to_target(rows, plan):
    assert plan["size"].tolist() == [len(plain.words(text)) for _, text, _ in rows]
    sources = plan.groupby("source", dropna=False).agg(
        target=("target", "first"), taken=("taken", "sum")
    )
    assert sources.target.sum() == pytest.approx(plan["size"].sum())
    np.testing.assert_allclose(sources.taken, sources.target, rtol=0.015)
    full_epochs = np.floor(plan.target / plan.source_size)
    assert plan.copies.between(full_epochs, np.minimum(full_epochs + 1, 3)).all()


def test_each_stratum_selects_fixed_size_sample_by_lowest_odds_ratio(plan):
    plan = plan[plan["size"] > 0]
    is_sampled = plan.copies > np.floor(plan.target / plan.source_size)
    odds_ratio = (plan.draw / (1 - plan.draw)) / (plan.inclusion / (1 - plan.inclusion))
    for _, stratum in plan.groupby(
        [plan.source, np.floor(STRATA_PER_DOUBLING * np.log2(plan["size"]))]
    ):
        sample_mask = is_sampled[stratum.index]
        assert (
            not odds_ratio[stratum.index][sample_mask].max()
            > odds_ratio[stratum.index][~sample_mask].min()
        )
        if stratum.inclusion.max() < 1:
            assert sample_mask.sum() == pytest.approx(stratum.inclusion.sum())


def test_copy_counts_match_reference_pareto_sampling(plan):
    expected = {}
    for _, source in plan.groupby("source", dropna=False):
        full_epochs, fraction = divmod(source.target.iloc[0] / source["size"].sum(), 1)
        expected |= dict.fromkeys(source.doc_id, full_epochs)
        non_empty, carry = source[source["size"] > 0], 0.0
        for _, stratum in reversed(
            list(
                non_empty.groupby(
                    np.floor(STRATA_PER_DOUBLING * np.log2(non_empty["size"]))
                )
            )
        ):
            sizes = stratum["size"]
            quota = carry + fraction * sizes.sum()
            size_per_draw = (sizes**2).sum() / sizes.sum()
            n_sampled = (
                len(sizes)
                if quota + size_per_draw / 2 > sizes.sum()
                else max(int(quota / size_per_draw + 0.5), 0)
            )
            carry = quota - (
                sizes.sum() if n_sampled == len(sizes) else n_sampled * size_per_draw
            )
            inclusion_prob = (n_sampled * sizes / sizes.sum()).clip(upper=1)
            odds_ratio = (
                stratum.draw
                / (1 - stratum.draw)
                * (1 - inclusion_prob)
                / inclusion_prob
            )
            expected |= dict.fromkeys(
                stratum.doc_id[odds_ratio.nsmallest(n_sampled).index], full_epochs + 1
            )
    assert dict(zip(plan.doc_id, plan.copies)) == expected


def test_documents_are_sampled_in_proportion_to_priority(documents):
    docs = documents([(doc_id, "one two", "a") for doc_id in range(6000)])
    plan = plan_mix(
        docs, {"a": 1}, share=0.3, priority=1 + col("doc_id") % 3
    ).toPandas()
    assert plan.copies.sum() == 1800
    np.testing.assert_allclose(
        plan.groupby(plan.doc_id % 3).copies.mean(), [0.15, 0.3, 0.45], atol=0.03
    )


def test_plan_is_independent_of_partitioning(documents, rows, plan, many_partitions):
    actual = (
        plan_mix(documents(rows[::-1]).repartition(5), WEIGHTS)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.copies for row in actual] == plan.copies.tolist()


def test_edge_case_rows_are_replicated_as_planned(documents, salted_joins):
    rows = [
        *rows_of(EDGE_CASE_TEXTS),
        (None, "no id", "a"),
        (100, "twice", "a"),
        (100, "twice", "a"),
    ]
    docs = documents(rows).selectExpr("*", "'mine' AS copies", "1 AS place")
    plan = plan_mix(docs, {"a": 1, "b": 1, None: 1}, priority=lit(float("nan")))
    copies = {row.doc_id: row.copies for row in plan.collect()}
    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns and copies[100] == 3
    assert Counter(mixed.collect()) == Counter(
        (*row, "mine", 1) for row in rows for _ in range(copies[row[0]])
    )


def test_handles_empty_input(documents):
    assert apply_mix(documents([]), plan_mix(documents([]), WEIGHTS)).count() == 0
