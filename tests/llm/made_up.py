"""Small tables made up for the tests, with the oddities that real ones have."""

from __future__ import annotations

import random

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "size long, key string, text_a string, component long, copies int, start int")


def words(rng: random.Random, n: int, syllables: str = "ba do ke li mu na po ri su te") -> list[str]:
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(n)]


def document(doc_id, text, lang="en", source="a"):
    # The columns after n_chars have names that operators might use for their own.
    return (doc_id, text, lang, source, len(text or ""), 7, "k", "x", -1, 3, 5)


def odd_rows() -> list[tuple]:
    """NULLs in every column, empty and very long texts, ties, and repeated rows."""
    rng = random.Random(4)
    text = " ".join(words(rng, 120))
    return [
        document(1, text), document(2, text), document(2, text), document(3, text.upper() + "!"),
        document(4, None), document(5, ""), document(6, "?! ... \n\t"), document(7, "one"),
        document(8, "two words"), document(9, "two words", None, None),
        document(10, " ".join(words(rng, 60_000))), document(11, "na " * 3000),
        document(None, text, None, None), document(None, None), (12, *[None] * 10),
        document(13, "\u0000été \U0001F600 " + text[:300]),
        *[document(i, " ".join(words(rng, 200, "sch ung keit lich ver")), "de", "b") for i in (14, 15)]]
