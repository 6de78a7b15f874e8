import hashlib
import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from fitloom.functions import cells, randomness, scores
from fitloom.functions.arrays import apply_matrix_udf
from fitloom.functions.expressions import array_literal


@pytest.fixture
def apply(table):
    """Return a helper that evaluates an expression on a column ``x`` built from the given values."""
    return lambda expression, data_type, values: [
        row[0]
        for row in table(f"x {data_type}", zip(values)).select(expression).collect()
    ]


def test_array_literals_preserve_full_precision(spark):
    doubles = [0.1 + 0.2, 5e-324, -math.inf, 1.5, -2.0]
    integers = [-(2**63), 0, 2**63 - 1]
    assert list(
        spark.range(1)
        .select(array_literal(doubles), array_literal(integers, "bigint"))
        .first()
    ) == [doubles, integers]


def test_parse_number_accepts_only_finite_numeric_strings(apply):
    valid = {" 12 ": 12.0, "-.5": -0.5, "+3.": 3.0, "1.2e3": 1200.0}
    invalid = [
        "",
        " ",
        ".",
        "NA",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "12?",
        "1,204.50",
        "1\n",
        "\t1",
        "٣",
        None,
    ]
    actual = apply(cells.parse_number(col("x")), "STRING", [*valid, *invalid])
    assert actual == [*valid.values()] + [None] * len(invalid)


def test_parse_integer_accepts_only_64_bit_integers(apply):
    inputs = [" +7 ", "-9223372036854775808", "9223372036854775808", "1.0", "007"]
    assert apply(cells.parse_integer(col("x")), "STRING", inputs) == [
        7,
        -(2**63),
        None,
        None,
        7,
    ]


def test_parse_date_accepts_only_valid_dates_in_supported_formats(apply):
    inputs = [
        "2024-02-29",
        "20230514T235959",
        "2023-02-29",
        "20230514T240000",
        "2023-5-14",
        "20230514",
        "?",
        "2023-05-14 ",
    ]
    assert (
        apply(cells.parse_date(col("x")), "STRING", inputs)
        == [date(2024, 2, 29), date(2023, 5, 14)] + [None] * 6
    )


def test_finite_excludes_null_nan_and_infinity(apply):
    assert (
        apply(
            cells.is_finite(col("x")),
            "DOUBLE",
            [0.0, -1e308, None, math.nan, math.inf, -math.inf],
        )
        == [True] * 2 + [False] * 4
    )


def test_recode_requires_exact_match(apply):
    x = col("x")
    inputs = ["No service", "No", "no", None]
    assert apply(cells.recode(x, {"No": 0}), "STRING", inputs) == [None, 0, None, None]
    assert apply(
        cells.recode(x, {"No service": "No"}, keep_others=True), "STRING", inputs
    ) == ["No", "No", "no", None]


def test_shuffle_rank_is_the_md5_prefix(apply):
    expected = [
        int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16)
        for key in (1, -5, 2**62)
    ]
    assert apply(randomness.shuffle_rank("x", 42), "BIGINT", [1, -5, 2**62]) == expected


def test_shuffle_rank_upper_bound_is_exclusive(apply):
    bounds = {0: False, 1494077868: False, 1494077869: True, 2**32: True}
    assert {
        bound: apply(randomness.shuffle_rank_below("x", 42, bound), "BIGINT", [1])[0]
        for bound in bounds
    } == bounds


def test_bootstrap_counts_are_independent_poisson_draws(spark):
    sql_counts = np.array(
        spark.range(20_000)
        .select(*(randomness.bootstrap_count("id", seed) for seed in (0, 1)))
        .toPandas()
    ).T
    hashes = randomness.splitmix64(np.arange(20_000, dtype=np.uint64))
    for counts in (
        sql_counts,
        np.array([randomness.bootstrap_counts(hashes, seed) for seed in (0, 1)]),
    ):
        np.testing.assert_allclose(counts.mean(axis=1), 1, atol=0.03)
        np.testing.assert_allclose(np.cov(counts), np.eye(2), atol=0.05)


def test_converts_scores_to_labels(apply):
    assert apply(scores.sigmoid(col("x")), "DOUBLE", [-1e300, 0.0, 1e300, None]) == [
        0.0,
        0.5,
        1.0,
        None,
    ]
    assert apply(scores.threshold_label(col("x")), "DOUBLE", [0.5, 0.51, None]) == [
        0,
        1,
        None,
    ]
    assert apply(
        scores.array_argmax("x"), "ARRAY<DOUBLE>", [[0.1, 0.4, 0.4], None]
    ) == [1, None]


def test_matrix_udf_returns_null_for_incomplete_rows(table):
    df = table(
        "x ARRAY<DOUBLE>",
        zip([[1.0, 2.0], None, [None, 1.0], [math.nan, 0.0], [3.0, 4.0]]),
    )
    doubled = apply_matrix_udf(lambda x: 2 * x, col("x"), "array<double>")
    assert [row[0] for row in df.select(doubled).collect()] == [
        [2.0, 4.0],
        None,
        None,
        None,
        [6.0, 8.0],
    ]
    assert df.where("x IS NULL").select(doubled).first()[0] is None


# Example words from Porter's paper, each paired with its stem after all stemming steps.
STEMS = """
caresses caress  ponies poni  ties ti  cats cat  feed feed  agreed agre  plastered plaster  bled bled  motoring motor
sing sing  conflated conflat  troubled troubl  sized size  hopping hop  tanned tan  falling fall  hissing hiss
fizzed fizz  failing fail  filing file  happy happi  sky sky  relational relat  conditional condit  rational ration
digitizer digit  conformabli conform  vileli vile  vietnamization vietnam  operator oper  feudalism feudal
decisiveness decis  hopefulness hope  sensibiliti sensibl  triplicate triplic  formative form  electrical electr
goodness good  revival reviv  allowance allow  airliner airlin  replacement replac  adoption adopt  communism commun
effective effect  probate probat  rate rate  cease ceas  controll control  roll roll  generalizations gener
oscillators oscil  is is  as as
""".split()
