"""Brute-force reference implementations of the operators."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width=5):
    tokens = words((text or "").translate(_LOWER_CASE))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def connected_components(num_nodes, edges):
    """Label each node with the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def duplicate_groups(rows, threshold_pct=80):
    shingle_sets = [shingles(text) for _, text in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    labels = connected_components(
        len(rows),
        (
            (i, j)
            for (i, a), (j, b) in pairs
            if a and 100 * len(a & b) >= threshold_pct * len(a | b)
        ),
    )
    members = defaultdict(list)
    for (doc_id, _), label in zip(rows, labels, strict=True):
        members[label].append(doc_id)
    return [
        (
            doc_id,
            len(doc_shingles),
            min({*members[label]} - {None}, default=None),
            len(members[label]),
        )
        for (doc_id, _), doc_shingles, label in zip(
            rows, shingle_sets, labels, strict=True
        )
    ]


def repeated_spans(rows, min_length=100):
    """Map each distinct row to its repeated byte spans and the bytes left after removing them."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed[start : start + min_length] = [True] * min_length
            seen.add(data[start : start + min_length])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        remaining_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed, strict=True)
            if not is_removed
        )
        results[doc_id, text] = [(run[0], run[-1] + 1) for run in runs], remaining_bytes
    return results


def maximal_repeats(strings, min_length):
    occurrences = defaultdict(set)
    for i, data in enumerate(strings):
        for start, end in combinations(range(len(data) + 1), 2):
            occurrences[data[start:end]].add((i, start))

    def is_diverse(positions, shift):
        neighbours = {
            strings[n][pos + shift] if 0 <= pos + shift < len(strings[n]) else (n, pos)
            for n, pos in positions
        }
        return len(neighbours) > 1

    return {
        repeat: positions
        for repeat, positions in occurrences.items()
        if len(repeat) >= min_length
        and is_diverse(positions, -1)
        and is_diverse(positions, len(repeat))
    }


def quality_measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens),
    }


def plain_identifiers(text):
    def get_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        return (
            sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(get_digits(value)[::-1])
            )
            % 10
            == 0
        )

    pii_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(get_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
