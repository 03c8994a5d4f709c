"""Naive reference implementations of the operators, and synthetic text generators for testing them."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import xxhash
from pyspark.sql import DataFrame, Row

# Synthetic languages: real stop words mixed with random words built from these syllables.
LANGUAGES = {
    "en": (
        "the of and to a in is that it for",
        "th er on an re he in ed nd ha at en es",
    ),
    "de": (
        "der die und in den von zu das mit sich",
        "sch ein ung keit lich ge be ver ö ü ä ß",
    ),
    "fr": (
        "de la le et les des en un du une",
        "eau ment ou ai é è ê ç que tion eux elle",
    ),
}


def generate_text(seed: int, num_words: int = 200, lang: str = "en") -> str:
    """Generate deterministic synthetic sentences for the given seed and language."""
    rng = random.Random(f"{seed} {lang}")
    stop_words, syllables = (items.split() for items in LANGUAGES[lang])

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choices(
                stop_words, [1 / rank for rank in range(1, len(stop_words) + 1)]
            )[0]
        return "".join(rng.choices(syllables, k=rng.randint(3, 4)))

    sentences = (
        " ".join(generate_word() for _ in range(min(12, num_words - start)))
        for start in range(0, num_words, 12)
    )
    return " ".join(f"{sentence[0].upper()}{sentence[1:]}." for sentence in sentences)


def make_near_duplicates(text: str, count: int) -> list[str]:
    """Return copies of the text, each with two random words replaced by numbers."""
    rng, duplicates = random.Random(count), []
    for _ in range(count):
        words = text.split()
        for index in rng.sample(range(len(words)), 2):
            words[index] = str(rng.randrange(10**6))
        duplicates.append(" ".join(words))
    return duplicates


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[object, Row]:
    return {row[id_col]: row for row in df.collect()}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def base_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def fingerprint(text: str | None, width: int = 3) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes: Iterable, edges: Iterable[Sequence]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: object) -> object:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j] + 1,
                    previous_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]
