"""Small made-up documents with odd rows, shared by the corpus tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, block string, size string"


def rows(n: int = 60, seed: int = 1, vocabulary: int = 300) -> list[tuple]:
    """Random texts, near and exact copies, shared passages, and odd rows.

    The last two columns clash with names that operators use themselves.
    """
    rng = random.Random(seed)

    def word() -> str:
        return f"w{rng.randrange(vocabulary)}" + rng.choice(["", "", "é", "X"])

    texts: list[str | None] = []
    passage = " ".join(word() for _ in range(20))
    for i in range(n):
        words = [word() for _ in range(rng.randrange(3, 90))]
        if i % 5 == 1 and texts[-1]:
            words = texts[-1].split(" ")
            words[len(words) // 2] = word()
        if i % 7 == 0:
            words.insert(len(words) // 2, passage)
        if i % 11 == 3 and texts[-1]:
            words = [texts[-1]]
        text = " ".join(words)
        texts.append(text.replace(" w1", "\nw1") if i % 3 == 0 else text)
    texts += [None, "", " \t\n", "one", "One two", "a  b\tc\x0bd\re", "ü", texts[0], "same " * 3000, passage]
    ids: list[int | None] = list(range(len(texts)))
    ids[5] = None
    out = [(i, t, rng.choice(["a", "a", "b", None]), "x", "y") for i, t in zip(ids, texts, strict=True)]
    out += [out[2], out[2], (3, "another text under a repeated id", "b", None, None)]
    rng.shuffle(out)
    return out
