"""Brute-force reference implementations used to verify the corpus operators."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(tokens: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(tokens[start : start + ngram_size])
        for start in range(len(tokens) - ngram_size + 1)
    ]


def shingle_set(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_ASCII_LOWER))
    return set(word_ngrams(tokens, min(shingle_size, len(tokens)))) if tokens else set()


def connected_components(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple[int, ...]]:
    """Cluster by exact Jaccard similarity and return sorted (doc_id, n_shingles, component_id)."""
    shingles_by_doc = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for doc_id, shingles in shingles_by_doc.items():
        overlaps = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        for other_id, n_shared in overlaps.items():
            if 100 * n_shared >= threshold_pct * (
                len(shingles) + len(shingles_by_doc[other_id]) - n_shared
            ):
                min_root, max_root = sorted((find_root(doc_id), find_root(other_id)))
                parent[max_root] = min_root
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return sorted(
        (doc_id, len(shingles_by_doc[doc_id]), find_root(doc_id)) for doc_id in texts
    )


def leaks(
    docs: dict[int, str | None], items: dict[int, str | None], threshold_pct: int
) -> list[tuple]:
    """Return sorted (doc_id, item_id, item_shingles, shared_shingles) for contaminated pairs."""

    def extract_shingles(text: str | None) -> set[tuple[str, ...]]:
        return set(word_ngrams(re.findall(r"[^\W_]+", (text or "").lower()), 5))

    shingles_by_item = {
        item_id: extract_shingles(text) for item_id, text in items.items()
    }
    return sorted(
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in (
            (doc_id, extract_shingles(text)) for doc_id, text in docs.items()
        )
        for item_id, item_shingles in shingles_by_item.items()
        if item_shingles
        and 100 * len(item_shingles & doc_shingles)
        >= threshold_pct * len(item_shingles)
    )


def kept_lines(texts: dict[int, str | None]) -> dict[int, list[str]]:
    first_doc_by_line: dict[str, int] = {}
    deduplicated = {}
    for doc_id in sorted(texts):
        lines = (texts[doc_id] or "").split("\n")
        keys = [line.strip(string.whitespace).translate(_ASCII_LOWER) for line in lines]
        deduplicated[doc_id] = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id
        ]
    return deduplicated


def rule_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = word_ngrams(tokens, 3)
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
