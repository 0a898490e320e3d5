"""Small tables made up for the tests: documents with odd rows among ordinary ones."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, n_lines string, `Sample.Key` int, KEPT string"


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Random texts of a small vocabulary, with nulls, empty and repeated rows and one long text."""
    pick = random.Random(seed)
    words = ["Alpha", "beta,", "GAMMA", "été", "漢字", "x", "ß%", "#1", "the", "The", "don't", "🙂", "a b", "\x1cq"]

    def text(size: int) -> str:
        return "".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\n", "\t", "\r\n"]) for _ in range(size))

    common = ["Shared header line", " shared HEADER line\t", "fußnote über allem"]
    rows = [text(pick.randint(0, 40)) + "\n" + pick.choice(common) for _ in range(n)]
    rows += [None, None, "", " ", "\n\n", "one", "\n", text(30_000), rows[0], rows[0] + " more", rows[1]]
    found = [(i, t, "own", i, "own") for i, t in enumerate(rows)]
    return found + [found[0], (None, rows[2], None, None, None), (None, None, None, None, None)]
