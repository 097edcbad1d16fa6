"""Token alignment against a plain Python version that compares all token spans."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from denialkit.llm.alignment import align_tokenizers, vocabulary
from tests.llm.texts import SCHEMA, SPECIAL, odd_documents

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def encoders():
    """The same two tokenizers through other readers, as lists of (id, bytes)."""
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def a(text):
        ids = plain.encode(" " + text, add_special_tokens=False).ids
        return [(i, bytes(byte[c] for c in plain.id_to_token(i))) for i in ids]

    def b(text):
        names = [(i, pieces.id_to_piece(i)) for i in pieces.encode(text)]
        return [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i, p in names]
    return a, b


def spans(tokens):
    at, out = 0, []
    for i, raw in tokens:
        out.append((i, at, at + len(raw)))
        at += len(raw)
    return out


def align_all(rows, encoders):
    found, counts = [], Counter()
    for i, text in rows:
        a, b = [encode(text) if text else [] for encode in encoders]
        if text and not b"".join(r for _, r in a) == b"".join(r for _, r in b) == (" " + text).encode():
            a = b = []
        a, b = spans(a), spans(b)
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        counts.update(links)
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = ["|".join(",".join(str(x) for x, _, e in side if start < e <= stop) for side in (a, b))
                  for start, stop in zip([0, *cuts], cuts)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        found.append((i, len(a), len(b), len(cuts), links, digest))
    top = Counter()
    for (_, y), n in counts.items():
        top[y] = max(top[y], n)
    return sorted((i, a, b, g, len(links), sum(counts[p] == top[p[1]] for p in links), sum(counts[p] for p in links), d)
                  for i, a, b, g, links, d in found)


@pytest.mark.parametrize("partitions", [1, 5])
def test_alignment_equals_comparing_all_spans(spark, encoders, partitions):
    rows = odd_documents(long=700)
    got = align_tokenizers(spark.createDataFrame(rows, SCHEMA).repartition(partitions), *FILES)
    assert sorted(map(tuple, got.collect())) == align_all([r[:2] for r in rows], encoders)


def test_ids_equal_those_of_the_other_reader(encoders):
    """Every character of the basic plane, beside letters and spaces."""
    texts = SPECIAL[4:] + ["".join(f"a{chr(c)}b {chr(c)} 1{chr(c)}" for c in range(start, start + 256)
                                  if not 0xD800 <= c < 0xE000) for start in range(0, 1 << 16, 256)]
    texts = [t for t in texts if t]
    ids, count = vocabulary(FILES[0]).encode(texts)
    want = [[i for i, _ in encoders[0](t)] for t in texts]
    assert count.tolist() == [len(x) for x in want]
    assert ids.tolist() == [i for x in want for i in x]


def test_empty_table_and_texts_without_tokens(spark):
    docs = spark.createDataFrame(odd_documents(long=50), SCHEMA)
    assert align_tokenizers(docs.limit(0), *FILES).count() == 0
    rows = align_tokenizers(docs.where("text is null or text = ''"), *FILES).collect()
    assert [tuple(r)[1:] for r in rows] == [(0, 0, 0, 0, 0, 0, "")] * 2
