"""Plain Python reference implementations used to verify the corpus operators."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

from fitloom.llm.tokenizer import default_tokenizer

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def ngrams(sequence: list, width: int) -> list[tuple]:
    return list(zip(*(sequence[offset:] for offset in range(width))))


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words(text, lower=True)
    return frozenset(ngrams(tokens, min(width, len(tokens))))


def text_statistics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 3))
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams(tokens, 3))
        if counts[ngram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def links(
    texts: dict[int, str | None], width: int, threshold: str
) -> set[tuple[int, int]]:
    shingle_sets = {
        doc_id: shingle_set
        for doc_id, text in sorted(texts.items())
        if (shingle_set := shingles(text, width))
    }
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    return {
        (a, b)
        for a, b, n in overlaps
        if denominator * n
        >= numerator * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    }


def components(nodes, edges) -> dict[int, int]:
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(nodes):
        frontier = {root} - component_ids.keys()
        while frontier:
            component_ids |= dict.fromkeys(frontier, root)
            frontier = {
                other
                for node in frontier
                for other in neighbours[node]
                if other not in component_ids
            }
    return component_ids


def remove_duplicate_spans(
    texts: dict[int, str | None], width: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        tokens, duplicate_positions = words(text), set()
        for i, ngram in enumerate(ngrams(tokens, width)):
            if ngram in seen:
                duplicate_positions.update(range(i, i + width))
            seen.add(ngram)
        deduplicated[doc_id] = [
            word for i, word in enumerate(tokens) if i not in duplicate_positions
        ]
    return deduplicated


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str | None, eos_id: int, path: str | None = None) -> list[int]:
    return [
        *_tokenizer(path or default_tokenizer())
        .encode(text or "", add_special_tokens=False)
        .ids,
        eos_id,
    ]


def known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted([a, b], key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def find_spelling_variants(
    counts: dict[str, int], candidate_pairs, min_ratio: int = 10
) -> list[tuple]:
    """Return (word, form, root, n, n_near, form_n) rows, linking the candidate pairs at edit distance 1."""
    neighbours, forms = defaultdict(set), {}
    for a, b in candidate_pairs:
        if one_edit_apart(a, b):
            neighbours[a].add(b)
            neighbours[b].add(a)
    for word, variants in neighbours.items():
        most_frequent = min(variants, key=lambda variant: (-counts[variant], variant))
        if counts[most_frequent] >= min_ratio * counts[word]:
            forms[word] = most_frequent

    def find_root(word: str) -> str:
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in sorted(counts.items())
    ]


def trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256) per node."""
    rows = []

    def visit(
        conv_ids: list[int], depth: int, parent_id: int | None, text: str
    ) -> tuple[int, int]:
        children = defaultdict(list)
        for conv_id in conv_ids:
            children[tuple(conversations[conv_id][depth : depth + 1])].append(conv_id)
        ends_sha256 = hashlib.sha256(
            ",".join(map(str, children.pop((), []))).encode()
        ).hexdigest()
        child_stats = [
            visit(child_ids, depth + 1, conv_ids[0], turn[1])
            for (turn,), child_ids in children.items()
        ]
        n_leaves = sum(n for n, _ in child_stats) or 1
        saved_tokens = (len(conv_ids) - 1) * len(text.encode()) + sum(
            n for _, n in child_stats
        )
        rows.append(
            (
                conv_ids[0],
                depth,
                parent_id,
                len(conv_ids),
                len(children),
                n_leaves,
                saved_tokens,
                ends_sha256,
            )
        )
        return n_leaves, saved_tokens

    visit(sorted(conversations), 0, None, "")
    return sorted(rows)


def bigrams(text: str | None) -> list[tuple]:
    return ngrams([None, *words(text, lower=True)], 2)


def kneser_ney(examples, discount: float, word_discount: float):
    """Fit a Kneser-Ney model on (text, label, weight) examples and return a function for P(word | history, label)."""
    bigram_counts = defaultdict(Counter)
    continuation_counts = [Counter(), Counter()]
    pooled_counts = Counter()
    for text, label, weight in examples:
        for history, word in set(bigrams(text)):
            bigram_counts[label, history][word] += weight
    for (label, _), counts in bigram_counts.items():
        continuation_counts[label].update(
            {word: min(n, discount) for word, n in counts.items()}
        )
    for counts in continuation_counts:
        pooled_counts.update(
            {word: min(n, word_discount) for word, n in counts.items()}
        )

    def build_interpolator(counts: Counter, discount: float):
        total = counts.total()
        backoff_mass = sum(min(n, discount) for n in counts.values())
        return lambda word, lower: (
            (max(counts[word] - discount, 0) + backoff_mass * lower) / total
            if total
            else lower
        )

    get_bigram_model = cache(
        lambda label, history: build_interpolator(
            bigram_counts[label, history], discount
        )
    )
    unigram_models = [
        build_interpolator(counts, word_discount) for counts in continuation_counts
    ]
    pooled_total = pooled_counts.total() + 1
    return lambda label, history, w: get_bigram_model(label, history)(
        w, unigram_models[label](w, pooled_counts.get(w, 1) / pooled_total)
    )
