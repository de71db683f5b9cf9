"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string

SCHEMA = "doc_id long, text string, lang string, source string"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(
    seed: int,
    n_words: int = 80,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo",
) -> str:
    """Generate deterministic text from random pseudo-words, with sentence and line breaks."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_TO_LOWER))


def nulls_last(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id


# Covers nulls in every column, empty and very long texts, special characters, duplicate rows and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, prose(1), "en", "web"),
    (1, prose(1), "en", "web"),
    (2, prose(2), "de", "web"),
    (2, prose(3), None, "books"),
    (3, prose(2).replace(" ", " \t"), "en", None),
    (None, prose(2), None, None),
    (None, prose(4), "en", "web"),
    (4, None, "en", "web"),
    (5, "", "en", "books"),
    (6, " \n\t\x0b\x0c\r", "de", "books"),
    (7, "Ünï ÇODE İ ſ K   a b \x1c \x85 😀 梦 \x00", "de", "web"),
    (8, prose(5, 40_000), "en", "books"),
    (9, "x" * 100_000, "en", "web"),
    (-(2**63), "one", "en", "web"),
    (2**63 - 1, "One  two", "en", "web"),
    (None, None, None, None),
]

# Names that collide with output or intermediate columns (including case variants), and names that need quoting.
CONFLICTING_COLUMNS = (
    "row id text_sha256 count size salt salts hash word bits found group KEPT keep_id Score fingerprint mask cell "
    "tokens draw probability shard slot range spans n_words n_tokens number token_ids lang_pred predicted a.b c`d"
).split()
