"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def without_repeats(
    texts: list[bytes], min_length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Deduplicate substrings in input order and return each text's removed spans and remaining bytes."""
    seen, results = set(), []
    for text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if (window := text[start : start + min_length]) in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        remaining = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", duplicate_mask)], remaining)
        )
    return results


def fingerprint(text: str | None) -> int:
    words = WORD.findall(lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * votes.count("1") > len(hash_bits))) for votes in zip(*hash_bits)
        ),
        2,
    )


def classes(fingerprints: set[int], max_distance: int) -> dict[int, frozenset[int]]:
    """Map each fingerprint to its connected component, linking pairs within the given Hamming distance."""
    components = {value: frozenset([value]) for value in fingerprints}
    for a, b in itertools.combinations(fingerprints, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


class Ppm:
    """PPM model (method C with exclusion) that scores one symbol at a time."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for context, symbol in itertools.chain.from_iterable(map(self.events, texts)):
            for start in range(order + 1):
                self.followers[context[start:]][symbol] += 1

    def events(self, text: str | None) -> list[tuple[bytes, int]]:
        padded = b"\xff" * self.order + lower(text).encode() + b"\xff"
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.followers.get(context[start:]):
                denominator = sum(
                    count for other, count in counts.items() if other not in excluded
                ) + len(counts)
                if symbol in counts:
                    return escape_prob * counts[symbol] / denominator
                escape_prob *= len(counts) / denominator
                excluded |= set(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(
            count * math.log10(self.probability(*event))
            for event, count in Counter(self.events(text)).items()
        )


def containment(item_text: str | None, doc_text: str | None) -> float:
    item_words, doc_words = (
        re.findall(r"[^\W_]+", (text or "").lower()) for text in (item_text, doc_text)
    )
    shingle_size = min(5, len(item_words))
    item_shingles, doc_shingles = (
        set(zip(*[words[start:] for start in range(shingle_size)]))
        for words in (item_words, doc_words)
    )
    return (
        len(item_shingles & doc_shingles) / len(item_shingles) if item_shingles else 0.0
    )
