"""Brute-force reference implementations of the exact operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
import xxhash


def hash_shingles(text: str | None, shingle_size: int) -> list[int]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            words[start : start + shingle_size]
            for start in range(max(1, len(words) - shingle_size + 1))
        ]
        if words
        else []
    )
    return [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]


def compute_simhash(text: str | None) -> int:
    hashes = hash_shingles(text, 3)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset[int]]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_hamming_distance(
    fingerprints: Iterable[int], max_distance: int
) -> dict[int, frozenset[int]]:
    fingerprints = set(fingerprints)
    return find_connected_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ),
    )


def find_repeated_spans(
    texts: Sequence[bytes], min_length: int
) -> list[list[tuple[int, int]]]:
    counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    spans = []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if counts[text[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = b"1" * min_length
        spans.append([match.span() for match in re.finditer(b"1+", duplicate_mask)])
    return spans


def remove_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def compute_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text`, filling the matrix row by row."""
    code_points = np.array([ord(char) for char in text], int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())
