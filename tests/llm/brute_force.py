"""Brute-force reference implementations of the corpus operators that process one text or pair at a time."""

import re
from collections import Counter

import xxhash

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def sliding_windows(words, window_size):
    return [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]


def compute_rule_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(sliding_windows(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(sliding_windows(words, 5))
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    fails_hard_rule = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        fails_hard_rule,
    )


def compute_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = sliding_windows(words, 3) or ([words] if words else [])
    hash_counts = Counter(
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(
            count
            for shingle_hash, count in hash_counts.items()
            if shingle_hash >> bit & 1
        )
        for bit in range(64)
    ]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(shingles)
    )


def find_connected_components(values, is_adjacent):
    """Map each value to its connected component."""
    component_by_value = {}
    for value in set(values):
        if value not in component_by_value:
            component, frontier = {value}, [value]
            while frontier:
                current = frontier.pop()
                neighbors = {
                    candidate
                    for candidate in values
                    if candidate not in component and is_adjacent(current, candidate)
                }
                component |= neighbors
                frontier += neighbors
            component_by_value.update(dict.fromkeys(component, frozenset(component)))
    return component_by_value


def without_repeats(docs, window_size):
    """Remove passages that also occur under a lower id; return (id, word count, removed count, text) per document."""
    min_id_by_passage = {}
    for doc_id, text in docs:
        for passage in (
            sliding_windows(split_words(text), window_size)
            if doc_id is not None
            else []
        ):
            min_id_by_passage[passage] = min(
                doc_id, min_id_by_passage.get(passage, doc_id)
            )
    results = []
    for doc_id, text in docs:
        words, removed_positions = split_words(text), set()
        for start, passage in enumerate(sliding_windows(words, window_size)):
            if doc_id is not None and min_id_by_passage[passage] < doc_id:
                removed_positions.update(range(start, start + window_size))
        deduplicated_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return results
