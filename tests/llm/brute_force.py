"""Unoptimized reference implementations of the operators in plain Python."""

import math
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from xxhash import xxh64_intdigest

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def letter_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def simhash(text, shingle_size=3):
    words = split_on_whitespace(text)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def connected_components(nodes, is_adjacent):
    """Map each node to its connected component, as a frozenset."""
    unvisited, components = set(nodes), {}
    while unvisited:
        members = [unvisited.pop()]
        for member in members:
            neighbours = {other for other in unvisited if is_adjacent(member, other)}
            unvisited -= neighbours
            members += neighbours
        components |= dict.fromkeys(members, frozenset(members))
    return components


def quotations(texts, items, window=13):
    """Yield `(word count, matched word count, matched benchmark item IDs)` for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = letter_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for text in texts:
        words, matched_positions, matched_ids = letter_words(text), set(), set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield len(words), len(matched_positions), sorted(
            str(item) for item in matched_ids if item is not None
        )


def longest_common_substring(first, second):
    """Return `(length, start in first, start in second)`, breaking ties by earliest position."""
    best, lengths = (0, 0, 0), {}
    for i, word in enumerate(first):
        lengths = {
            j: lengths.get(j - 1, 0) + 1
            for j, other in enumerate(second)
            if other == word
        }
        best = min([best, *((-n, i - n + 1, j - n + 1) for j, n in lengths.items())])
    return -best[0], *best[1:]


def remove_repeated_spans(texts, length, keep_first):
    """Yield the removed spans and the remaining bytes for each text, in input order."""
    texts = [(text or "").encode() for text in texts]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    seen = set()
    for text, text_windows in zip(texts, windows):
        removal_mask = bytearray(len(text))
        for start, window in enumerate(text_windows):
            if window in seen if keep_first else counts[window] > 1:
                removal_mask[start : start + length] = b"x" * length
            seen.add(window)
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], remaining_bytes


def find_known_secrets(text):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def unigram_scores(training_texts, texts):
    """Yield each text's token count, known-token count, training token total and log10 probability."""
    counts = Counter(
        token for text in training_texts for token in [*split_on_whitespace(text), None]
    )
    total = counts.total()
    for text in texts:
        token_counts = [counts[token] for token in [*split_on_whitespace(text), None]]
        score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for c in token_counts
        )
        yield len(token_counts), sum(c > 0 for c in token_counts), total, score


def kneser_ney_bits(training_texts, text, order=5, discount=0.75, alphabet_size=4096):
    def extract_ngrams(line):
        words = re.findall(r"[^\W\d_]+", line.lower())
        symbols = " " * (order - 1) + "".join(f"{word} " for word in words)
        return [symbols[i : i + order] for i in range(len(symbols) - order + 1)]

    counts = {
        order: Counter(
            ngram for line in training_texts for ngram in extract_ngrams(line)
        )
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])

    def probability(ngram):
        if not ngram:
            return 1 / alphabet_size
        successor_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        discounted_count = max(counts[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return [-math.log2(probability(ngram)) for ngram in extract_ngrams(text)]
