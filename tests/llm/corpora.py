"""Small synthetic corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size digest rank key row first_id n_equals n_rows label score predicted shard weight copies "
    "rate target source_size component_id keep_id spans ids piece_id prompt response sections"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two words",
    "just five words are here",
    " just  five\twords are\nHERE ",
    "no\xa0break \xa0 and other 　 spaces\x85 \x1c end  \n",
    "caf\xe9 CAF\xc9 café \U0001f33e\U0001f33e 中文 \x00 nul",
    "it's  we'll \n\n\nlines\r\n  indented <|endoftext|> 12345 ...",
    "x" * 9000,
    "again " * 3000,
]


def random_text(n_words: int, seed: object) -> str:
    """Generate random words. Texts with different seeds share almost no shingles."""
    rng = random.Random(str(seed))
    syllables = [
        "an",
        "er",
        "th",
        "ing",
        "ou",
        "re",
        "st",
        "\xe9",
        "ly",
        "on",
        "ka",
        "mi",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Replace ``n_edits`` randomly chosen words with words that occur in no other text."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{rng.getrandbits(48)}"
    return " ".join(tokens)


def make_document_rows(texts: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    return [(i, text, f"source{i % 3}") for i, text in enumerate(texts, first_id)]


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, duplicate rows and ids, extreme ids and a huge text."""
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, random_text(200_000, "long")], first_id=-3
    )
    extra_rows = [
        (None, "no id", "source0"),
        (5, "another text for id five", None),
        (5, None, None),
    ]
    return [
        *rows,
        *rows[:5],
        *extra_rows,
        (2**63 - 1, random_text(30, 1), None),
        (-(2**63), random_text(30, 1), ""),
    ]


def texts_by_doc_id(rows: Iterable[tuple]) -> dict[int, str]:
    """Map each document id to its text, in ascending id order."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def words(text: str) -> list[str]:
    lowered = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def shingle_set(sequence: Sequence[str], width: int = 5) -> set[tuple]:
    n_shingles = max(len(sequence) - width + 1, min(len(sequence), 1))
    return {tuple(sequence[start : start + width]) for start in range(n_shingles)}


def similar_pairs(sets: dict, threshold: str = "0.8") -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if (overlap := len(sets[a] & sets[b]))
        and overlap >= Fraction(threshold) * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
