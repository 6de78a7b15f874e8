"""Small test corpora. All text is synthetic."""

import random
from itertools import accumulate

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two\twords",
    "no break　here \x1c \x00 Émile ÉMILE 日本語 😀 #*$ <b>&amp;</b>",
    "x" * 70_000,
    "again " * 3000,
    "line\nline\n\nline \nline\r\nline",
]


def generate_zipf_words(
    rng: random.Random, n_words: int, n_distinct: int = 2000, stem: str = "w"
) -> list[str]:
    """Sample words from a Zipf distribution to mimic word frequencies in natural text."""
    cum_weights = list(accumulate(1 / (rank + 1) for rank in range(n_distinct)))
    return [
        f"{stem}{rank}"
        for rank in rng.choices(range(n_distinct), cum_weights=cum_weights, k=n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"e{rng.randrange(300)}"] * rng.randint(
            0, 1
        )
    return words


def rows_of(texts, first_id: int = -3) -> list[tuple]:
    """Build document rows with non-contiguous IDs, cycling through three sources, one of which is null."""
    return [
        (first_id + 3 * i, text, ("a", "b", None)[i % 3])
        for i, text in enumerate(texts)
    ]
