"""Edge-case tests for validation, profiling, imputation and deduplication."""

from datetime import date
from math import inf, nan

import numpy as np
import pandas as pd
import pytest

from fitloom.errors import InputError
from fitloom.operators.conversion import parse_numbers
from fitloom.operators.imputation import (
    ConstantImputer,
    DropIncomplete,
    RandomImputer,
    Imputer,
)
from fitloom.operators.rows import DropDuplicates
from fitloom.operators.validation import find_violations
from tests.brute_force import column

COLUMNS = ["Income($)", "n.rooms", "town", "empty"]


@pytest.fixture
def gappy(table):
    rows = [
        (1, 10.0, 8, "b", None),
        (2, nan, 27, "?", None),
        (3, inf, None, "a", None),
        (4, 15.0, 10, " ", None),
        (5, 2.0, 15, None, None),
    ]
    return table(
        "row_id BIGINT, `Income($)` DOUBLE, `n.rooms` INT, town STRING, empty DOUBLE",
        rows,
    )


@pytest.mark.parametrize(
    ("statistic", "income", "rooms"),
    [
        ("mean", 9.0, 15.0),
        ("median", 10.0, 12.5),
        ("floored_median", 10.0, 12.0),
        ("most_frequent", 2.0, 8),
    ],
)
def test_imputes_missing_values_with_column_statistic(gappy, statistic, income, rooms):
    imputed = Imputer(COLUMNS, statistic).fit(gappy).transform(gappy).collect()
    assert imputed[1:3] == [(2, income, 27, " ", None), (3, income, rooms, "a", None)]
    assert type(imputed[2][2]) is type(rooms)


def test_imputes_date_and_boolean_columns_with_mode(table):
    df = table("day DATE, flag BOOLEAN", [(date(2024, 1, 2), True), (None, None)])
    assert (
        Imputer(["day", "flag"]).fit(df).transform(df).collect()
        == [(date(2024, 1, 2), True)] * 2
    )


def test_constant_imputer_preserves_column_types(gappy):
    imputed = ConstantImputer(COLUMNS, "7").fit(gappy).transform(gappy)
    assert imputed.dtypes == gappy.dtypes and imputed.collect()[1:3] == [
        (2, 7.0, 27, "7", 7.0),
        (3, 7.0, 7, "a", 7.0),
    ]


@pytest.mark.parametrize("value", [None, "none", "1.5", "3000000000", "NaN"])
def test_constant_imputer_rejects_incompatible_fill_value(gappy, value):
    with pytest.raises(InputError):
        ConstantImputer(COLUMNS, value).fit(gappy)


def test_random_imputer_respects_seed_and_range(gappy):
    imputer = RandomImputer(COLUMNS, low=5, high=6)
    imputed = column(imputer.transform(gappy), "empty")
    assert len(set(imputed)) == 5 and all(5 <= value < 6 for value in imputed)
    assert imputed == column(imputer.transform(gappy.repartition(3)), "empty")
    assert imputed != column(
        RandomImputer(COLUMNS, 5, 6, seed=1).transform(gappy), "empty"
    )


def test_single_space_is_not_treated_as_missing(gappy):
    assert column(DropIncomplete(COLUMNS[:3]).transform(gappy), "row_id") == [1, 4]


def test_deduplication_keeps_smallest_key_and_treats_nan_as_null(table):
    df = table(
        "row_id BIGINT, x DOUBLE, s STRING",
        [(9, nan, "a"), (4, None, "a"), (5, 0.0, "a"), (6, -0.0, "a"), (7, 0.0, "A")],
    )
    assert sorted(DropDuplicates().transform(df).collect()) == [
        (4, None, "a"),
        (5, 0.0, "a"),
        (7, 0.0, "A"),
    ]
    assert DropDuplicates().transform(df.drop("row_id")).count() == 3


def test_strict_parsing_raises_on_invalid_value(table):
    charges = table("row_id BIGINT, charge STRING", [(1, "2.5"), (2, None), (3, "12?")])
    assert column(parse_numbers(charges, "charge"), "status") == [
        "ok",
        "missing",
        "bad",
    ]
    assert (
        parse_numbers(charges.where("row_id < 3"), "charge", strict=True).count() == 2
    )
    with pytest.raises(InputError, match="row_id 3"):
        parse_numbers(charges, "charge", strict=True)


def test_validation_reports_all_violations(gappy):
    assert set(find_violations(gappy, "Income($)", " town ,Town,row_id").collect()) == {
        ("Income($)", "missing", 2, 2),
        ("town", "text", None, None),
        ("town", "missing", 1, 5),
        ("Town", "absent", None, None),
    }
    assert find_violations(gappy, "row_id", []).collect() == []
