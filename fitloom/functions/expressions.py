"""Column name quoting and expression builders that scale to any number of columns."""

import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, split


def quote(name: str) -> str:
    """Backtick-quote a column name so it can contain dots, spaces or brackets."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def array_literal(values: Iterable[float], element_type: str = "double") -> Column:
    """Build a large numeric array literal, passed as a single string to avoid one JVM call per element."""
    return split(lit(" ".join(map(str, values))), " ").cast(f"array<{element_type}>")


def _tree_reduce(
    combine: Callable[[Column, Column], Column],
    terms: Sequence[Column],
    identity: bool | int,
) -> Column:
    """Combine terms as a balanced tree, since a chain of thousands overflows the analyzer's stack."""
    if len(terms) <= 1:
        return terms[0] if terms else lit(identity)
    mid = (len(terms) + 1) // 2
    return combine(
        _tree_reduce(combine, terms[:mid], identity),
        _tree_reduce(combine, terms[mid:], identity),
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return _tree_reduce(operator.and_, list(conditions), True)


def any_of(conditions: Iterable[Column]) -> Column:
    return _tree_reduce(operator.or_, list(conditions), False)


def sum_of(terms: Iterable[Column]) -> Column:
    return _tree_reduce(operator.add, list(terms), 0)


def linear_combination(
    terms: Iterable[Column], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    return sum_of(
        term * float(weight) for term, weight in zip(terms, weights, strict=True)
    ) + float(intercept)
