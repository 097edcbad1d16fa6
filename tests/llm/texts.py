"""Texts made up for the tests, with odd rows and columns whose names operators use themselves."""

import random

SCHEMA = "doc_id long, text string, source string, id string, size string, key int, block string, mix string"
SPECIAL = ["", None, " \t\n", "x", "<|endoftext|> and <s> are plain text here", "naïve café 北京 🙂 é ▁   end",
           "tabs\tand\r\nlines\n\n\n  and   runs", "0" * 300 + " " + "é" * 200]


def prose(n, seed, letters="abcdefghij"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 4))) for _ in range(n))


def odd_documents(seed=0, long=20_000):
    texts = [*SPECIAL, *(prose(5 + 7 * i, seed + i) for i in range(40)), prose(long, seed + 99), "word " * 3000]
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", "x", "y", 1, "z", "m") for i, t in enumerate(texts)]
    return [*rows, rows[12], rows[12]]
