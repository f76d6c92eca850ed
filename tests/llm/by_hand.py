"""Naive reference implementations used to verify the operators' results."""

import math
import re
import string

from tests.llm.corpora import words

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def similarity_join(rows, width=5, percent=75):
    shingle_sets = []
    for _, text in rows:
        tokens = words((text or "").translate(ASCII_LOWER))
        starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
        shingle_sets.append({tuple(tokens[start : start + width]) for start in starts})
    neighbours = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if a and i != j and 100 * len(a & b) >= percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited, stack = {i}, [i]
        while stack:
            unvisited = set(neighbours[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        component_ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        yield doc_id, len(shingle_sets[i]), min(component_ids, default=None), len(
            neighbours[i]
        )


def remove_duplicate_spans(rows, window):
    def iter_ngrams(doc_id, text):
        tokens = words(text)
        for start in range(len(tokens) - window + 1):
            yield tuple(tokens[start : start + window]), (
                2**63 if doc_id is None else doc_id,
                start,
            )

    first_seen = {}
    for row in rows:
        for ngram, position in iter_ngrams(*row):
            first_seen[ngram] = min(first_seen.get(ngram, position), position)
    for doc_id, text in rows:
        duplicate_starts = [
            position[1]
            for ngram, position in iter_ngrams(doc_id, text)
            if first_seen[ngram] < position
        ]
        removed_indices = {
            start + i for start in duplicate_starts for i in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words(text)) if i not in removed_indices
        ]
        yield doc_id, remaining_words, len(words(text)), len(removed_indices)


def top_k(rows, k, convert=float, takes_part=lambda vector: True):
    valid_rows = [
        (vec_id, [convert(x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector) and takes_part(vector)
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in sorted(
        {i: vector for i, vector in valid_rows if i % 10 == 0}.items()
    ):
        dot_products = (
            (sum(a * b for a, b in zip(query, v)), i)
            for i, v in valid_rows
            if i != query_id
        )
        top_matches = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), i) for score, i in dot_products
        )[:k]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(top_matches, 1)
        )


def find_base_spans(text):
    """Find spans of the four base PII types (email, IP, card, phone) using simple regexes."""

    def extract_digits(span):
        return [int(digit) for digit in re.findall("[0-9]", span)]

    def passes_luhn(digits):
        indexed_digits = enumerate(reversed(digits))
        return (
            sum(n if i % 2 == 0 else 2 * n - 9 * (n > 4) for i, n in indexed_digits)
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda s: max(map(int, s.split("."))) <= 255),
        "card": (
            "[0-9]([ -]?[0-9])+",
            lambda s: 12 <= len(extract_digits(s)) <= 19
            and passes_luhn(extract_digits(s)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda s: 9 <= len(extract_digits(s)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_periodic_runs(tokens, min_words=6, min_repeats=4):
    """Return (start, period, length) for every periodic run, found by brute-force search."""
    period_by_span = {}
    for period in range(1, len(tokens) // min_repeats + 1):
        start = 0
        for i in range(len(tokens) - period + 1):
            if i + period == len(tokens) or tokens[i] != tokens[i + period]:
                if i + period - start >= max(min_words, min_repeats * period):
                    period_by_span.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted(
        (start, period, length) for (start, length), period in period_by_span.items()
    )
