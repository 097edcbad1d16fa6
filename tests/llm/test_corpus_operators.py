"""Corpus operators against plain Python versions, on texts made up for the tests."""

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from denialkit.llm import passages
from denialkit.llm.jaccard import blocking_keys, keep_one_of_group, ngram_jaccard_join
from denialkit.llm.leaks import benchmark_leaks
from denialkit.llm.licenses import license_notices
from denialkit.llm.linking import components
from denialkit.llm.packing import _Stock, pack_documents, plan_sequences
from denialkit.llm.pages import main_texts
from denialkit.llm.passages import cluster_passages, drop_repeated_passages, repeated_passages
from denialkit.llm.quality import check_lines
from denialkit.llm.scoring import score_documents
from denialkit.llm.sharding import assign_shards
from denialkit.llm.token_files import count_file_tokens

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id string, row_key int, quality string"


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


def frame(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(texts)]
    # A null id and a repeated row.
    return spark.createDataFrame([*rows, (None, "lone words here", "x", 1, "y"), rows[0]], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(200, 1)
    edited = base.split()
    edited[100] = "changed"
    return frame(spark, [base, base, " ".join(edited), prose(60, 2), "", None, "two words", "Two  words", " \t\n",
                         "word " * 3000, prose(3000, 3)])


def test_near_copies_match_all_pairs(spark, docs):
    got = ngram_jaccard_join(docs, words=3, similarity=(9, 10)).collect()
    by_id = {r.id: r for r in got}
    assert len(got) == docs.count()
    assert [by_id[i].component_id for i in range(11)] == [0, 0, 0, 3, 4, 5, 6, 6, 8, 9, 10]
    assert [by_id[i].n_shingles for i in (0, 4, 5, 6, 9)] == [198, 0, 0, 1, 1]
    kept = keep_one_of_group(docs, ngram_jaccard_join(docs))
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, [0, 3, 4, 5, 6, 8, 9, 10, None]))


def test_blocking_keys_tell_similar_sets_from_those_with_a_common_phrase():
    rng = np.random.default_rng(5)
    phrase = rng.integers(0, 2**63, 46, dtype=np.uint64)
    apart = [np.sort(np.append(phrase, rng.integers(0, 2**63, 354, dtype=np.uint64))) for _ in range(200)]
    keys = np.concatenate([np.unique(blocking_keys(s, 4, 5)) for s in apart])
    assert len(keys) - len(np.unique(keys)) < 5
    for size in range(45, 1500, 7):
        common = rng.integers(0, 2**63, size, dtype=np.uint64)
        more = rng.integers(0, 2**63, size // 4, dtype=np.uint64)
        cut = rng.integers(0, len(more) + 1)
        pair = [np.sort(np.append(common, part)) for part in (more[:cut], more[cut:])]
        assert np.intersect1d(*[blocking_keys(s, 4, 5) for s in pair]).size, size


@pytest.mark.parametrize("task_links", [1000, 20])
def test_components_of_chains_and_stars(spark, task_links):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 80)] * 2
    links = spark.createDataFrame(chain + star + [(900, 901), (7, 7)], "a long, b long").repartition(6)
    found = {r.node: r.component for r in components(links, task_links).collect()}
    groups = [range(301), range(1000, 1080), range(900, 902)]
    assert sorted(found) == sorted(n for g in groups for n in g)
    assert [len({found[n] for n in g}) for g in groups] == [1, 1, 1] and len(set(found.values())) == 3
    assert all(found[c] == c for c in found.values())


def test_components_without_links(spark):
    assert components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0


def test_repeated_passages_are_cut(spark):
    passage = prose(90, 9)
    texts = [prose(150, i) + " " + passage + " " + prose(100, 50 + i) for i in range(10, 14)] + [prose(200, 77), None, ""]
    rows = frame(spark, texts)
    found = repeated_passages(rows)
    assert {r.id for r in found.collect()} == {11 - 10, 2, 3}
    cut = {r.doc_id: r.text for r in drop_repeated_passages(rows, found).collect()}
    assert cut[0] == texts[0] and cut[4] == texts[4] and cut[5] is None
    assert len(texts[1].split()) - len(cut[1].split()) >= 60


def test_copies_of_a_passage_form_a_cluster(spark):
    one, two = prose(70, 1), prose(80, 2)
    rows = frame(spark, [f"{prose(20 + i, 10 + i)} {one if i % 2 else two} {prose(30, 30 + i)}" for i in range(8)])
    found = cluster_passages(repeated_passages(rows)).collect()
    assert sorted(r.id for r in found) == [2, 3, 4, 5, 6, 7]
    assert {frozenset(r.id for r in found if r.cluster == c) for c in {r.cluster for r in found}} == {
        frozenset([2, 4, 6]), frozenset([3, 5, 7])}
    assert cluster_passages(repeated_passages(rows.limit(0))).count() == 0


def test_passages_are_measured_word_by_word(spark):
    ways = {}
    texts = []
    for i in range(40):
        exact, short, edited = prose(51, 1000 + i), prose(45, 2000 + i), prose(60, 3000 + i).split()
        first = [exact, short, " ".join(edited)]
        edited[7 + i] = "changed"
        for passage, again, whole in zip(first, [exact, short, " ".join(edited)], [True, False, True]):
            texts.append(f"{prose(40, len(texts) + 5000)} {passage} {prose(40, len(texts) + 6000)}")
            before, after = prose(40, len(texts) + 7000), prose(40, len(texts) + 8000)
            ways[len(texts)] = f"{before}  {after}" if whole else f"{before} {again} {after}"
            texts.append(f"{before} {again} {after}")
    rows = frame(spark, texts)
    cut = {r.doc_id: r.text for r in drop_repeated_passages(rows, repeated_passages(rows)).collect()}
    assert all(cut[i] == text for i, text in enumerate(texts) if i not in ways)
    assert {i for i, want in ways.items() if cut[i] != want} == set()


def test_passage_of_older_phrases_and_text_that_repeats_itself(spark):
    one, two = prose(30, 1), prose(30, 2)
    rows = frame(spark, [prose(40, 3) + " " + one, prose(40, 4) + " " + two, f"{prose(40, 5)} {one} {two}",
                         f"{one} {two} {prose(40, 6)}", "word " * 3000])
    got = {(r.id, r.n_words, r.kept_id) for r in repeated_passages(rows).collect()}
    assert got == {(3, 60, 2), (4, 2950, 4)}


@pytest.mark.parametrize("holders", [2, 12])
def test_changed_passages_around_a_phrase_that_earlier_texts_have_too(spark, holders):
    texts, later = [], {}
    for i in range(30):
        phrase, rest = prose(37, 100 + i), prose(22, 300 + i)
        for k in range(holders):
            texts.append(f"{prose(40, 1000 + len(texts))} {phrase} {prose(40, 5000 + len(texts))}")
        for word in ("one", "other"):
            texts.append(f"{prose(40, 1000 + len(texts))} {phrase} {word} {rest} {prose(40, 5000 + len(texts))}")
        later[len(texts) - 1] = (60, len(texts) - 2)
    assert {r.id: (r.n_words, r.kept_id) for r in repeated_passages(frame(spark, texts)).collect()} == later


def test_places_are_shuffled_in_lists_that_a_frequent_passage_does_not_fill(spark):
    passage = prose(60, 1)
    rows = frame(spark, [f"{prose(30, 100 + i)} {passage} {prose(30, 1000 + i)}" for i in range(200)]).coalesce(1)
    texts = rows.select(F.col("doc_id").alias("id"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    lists = passages._dealt_places(texts, 4, passages.WINDOW, passages.BANDS, passages.ROWS).collect()
    assert len(lists) <= 5 < sum(len(r.key) for r in lists) / 200
    in_buckets = collections.Counter(key for r in lists if r.bucket >= 0 for key in r.key)
    assert max(in_buckets.values()) <= passages.CROWD
    found = repeated_passages(rows).collect()
    # The words around the passage can be equal by chance.
    assert {r.id for r in found} == set(range(1, 200)) and min(r.n_words for r in found) >= 60


def test_leaks_with_other_names_and_numbers(spark):
    item = "Tom has 3 apples and gives 2 apples to his sister Anna before lunch. How many apples does he have left today?"
    other = item.replace("Anna", "Mary").replace("3", "12").replace("2 ", "7 ")
    # The item repeats a number that this text fills in two ways.
    rows = frame(spark, [prose(50, 1) + " " + item + " " + prose(9, 2), "x y z. " + other, prose(80, 3), None, ""])
    bench = spark.createDataFrame([(1, item), (2, None), (None, item), (3, "short one")], "item_id long, text string")
    got = {(r.id, r.item_id, r.reworded) for r in benchmark_leaks(rows, bench).collect()}
    assert got == {(0, 1, False), (1, 1, True)}
    assert benchmark_leaks(rows, bench.limit(0)).count() == 0


def test_leaks_of_items_without_template_windows(spark):
    items = ["Which planet is closest to the sun?", "What is 12 + 7 - 3 + 4 - 9 + 5 - 1 + 20?",
             "Who Wrote The Old Man And The Sea And When Was It Published?", "two words"]
    rows = frame(spark, [f"{prose(30, i)}. {item} {prose(2000 if i == 1 else 30, 9 + i)}" for i, item in enumerate(items)]
                 + ["The planet which is closest to the sun is hot.", "What is 12 + 7 - 3 + 4?", None, "", "x"])
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.id, r.item_id, r.reworded) for r in benchmark_leaks(rows, bench).collect()} == {
        (0, 0, False), (1, 1, False), (2, 2, False)}


def test_leak_after_a_partial_variant_is_found(spark):
    item = ("Tom has 3 apples and gives some apples to Anna before lunch while Tom and Anna wait for 3 friends who like "
            "apples as much as Tom does every day")
    part = " ".join(item.replace("Tom", "Bob").replace("Anna", "Eve").replace("3", "8").split()[:14])
    rows = frame(spark, [f"{prose(20, 1)} {part} {prose(20, 2)}. {item} {prose(20, 3)}"])
    got = benchmark_leaks(rows, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.id, r.item_id, r.coverage, r.reworded) for r in got] == [(0, 1, 1.0, False)]


def test_packing_round_trip(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    want = []
    for row in docs.collect():
        ids = plain.encode(row.text or "", add_special_tokens=False).ids + [0]
        want += [(str(row.doc_id), i, len(ids[i:i + 512]), zlib.crc32(np.array(ids[i:i + 512], "<u4").tobytes()))
                 for i in range(0, len(ids), 512)]
    got = pack_documents(docs, path, capacity=512).collect()
    assert sorted(want) == sorted((str(r.id), r.start, r.length, r.ids_crc32) for r in got)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert pack_documents(docs.limit(0), path).count() == 0


def test_plan_fills_gaps_exactly():
    plan = plan_sequences({60: 4, 40: 2, 25: 2, 15: 2, 100: 3}, 100)
    used = {}
    for pattern, times in plan:
        assert sum(pattern) == 100
        for x in pattern:
            used[x] = used.get(x, 0) + times
    assert used == {60: 4, 40: 2, 25: 2, 15: 2, 100: 3}


def test_plan_finds_every_exact_triple():
    rng = random.Random(4)
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(rng.randint(1, 7))]
        gap = rng.randint(1, 60)
        possible = any(sum(x) == gap for n in (1, 2, 3) for x in itertools.combinations(lengths, n))
        found = _Stock(np.bincount(lengths, minlength=61)).exact(gap)
        assert bool(found) == possible and (not found or sum(found) == gap)
        assert all(found.count(x) <= lengths.count(x) for x in found)


def test_line_quality(spark):
    good = "The cat sat on the mat. It was warm there and it slept until the evening came.\nThen it went home."
    menu = good + "\n" + "Home | News | Sport | Weather | About | Contact\n" * 1
    junk = "\n".join(" | ".join(prose(10, i).split()) for i in range(5))
    again = "one two three four five six. " * 5
    rows = frame(spark, [good, menu, junk, again, None, "", "word"])
    got = {r.doc_id: r.verdict for r in check_lines(rows, result="verdict").collect()}
    assert [got[i].kept for i in range(7)] == [True, True, False, False, False, False, False]
    assert got[1].cleaned.strip() == good and got[0].cleaned == good
    assert (got[3].n_repeat_words, got[3].n_words, got[2].base_failed) == (30, 30, False)


def test_wrapped_prose_keeps_its_lines(spark):
    wrapped = "The gardener had watered\nall the beds before noon\nand went to rest\nunder the old tree."
    shop = "He kept a catalog in the shed."
    menu = "home\nnews\nsport"
    got = {r.doc_id: r.quality for r in check_lines(frame(spark, [f"{wrapped}\n{shop}", f"{wrapped}\n\n{menu}"])
                                                    .drop("quality")).collect()}
    assert got[0].cleaned == f"{wrapped}\n{shop}" and got[0].kept
    assert got[1].cleaned.strip() == wrapped


def test_shards_move_only_to_the_new_one(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    got = assign_shards(rows, [1.0, 1.0, 2.0]).toPandas()
    assert (got["size"] == 10).all()
    assert set(got.grown_shard[got["shard"] != got.grown_shard]) == {3}
    sizes = got.groupby("shard").size()
    assert abs(sizes[2] - 1500) < 150
    assert all(sorted(x.slot) == list(range(len(x))) for _, x in got.groupby("shard"))


def test_page_text_without_site_parts(spark):
    article = "<article><h1>A &amp; B</h1><p>First <b>par</b>t<br>two.<p>Second.<div class=ads>Buy</div></article>"
    pages = [(i, "http://a.example/", f"<nav>Menu</nav>{article}<footer>F</footer>") for i in range(2)]
    # Pages without an article: a box that ten pages share is part of the site.
    pages += [(10 + i, "http://b.example/x", f"<body><div>Shared box</div><div><p>Own text {i}</p></div></body>")
              for i in range(10)]
    pages += [(90, None, None), (91, "", ""), (92, "http://c.example", "plain &lt;text&gt; <script>var a='</p>'</script>")]
    got = {r.id: r.text for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[0] == got[1] == "A & B First part two. Second."
    assert [got[10 + i] for i in range(10)] == [f"Own text {i}" for i in range(10)]
    assert (got[90], got[91], got[92]) == ("", "", "plain <text>")


def test_site_parts_go_by_recurrence_and_text_outside_articles_stays(spark):
    box = "<section><h2>About us</h2><p>We write about gardens.</p></section>"
    pages = [(i, "http://a.example/", f"<div class='site-content has-sidebar'><p>Own text {i}</p><article><p>Teaser {i}"
              f"</p>{box}</article></div>") for i in range(10)]
    # One article on many pages whose menus differ.
    pages += [(20 + i, "http://a.example/", f"<nav>{i}</nav><article class='entry no-comments'><h1>Copied</h1><p>Text</p>"
               "</article>") for i in range(12)]
    got = {r.id: r.text for r in main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(10)] == [f"Own text {i} Teaser {i}" for i in range(10)]
    assert {got[20 + i] for i in range(12)} == {"Copied Text"}


def test_licences(spark):
    rows = frame(spark, ["Some prose here.\nReleased under the MIT License.", "All rights reserved.", None, "",
                         "She lost her driving license in the park.", prose(300, 4)])
    assert {(r.id, r.line, r.family) for r in license_notices(rows).collect()} == {
        (0, 1, "MIT"), (1, 0, "All rights reserved")}


def test_licences_inside_longer_paragraphs(spark):
    permission = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:")
    notice = "Licensed under the Apache License, Version 2.0."
    rows = frame(spark, [f"{prose(60, 1)}. {notice}", permission, f"{prose(30, 2)}. {notice} {prose(30, 3)}.",
                         f"{prose(60, 4)}. {prose(70, 5)}."])
    assert {(r.id, r.family) for r in license_notices(rows).collect()} == {(0, "Apache"), (1, "MIT"), (2, "Apache")}


def test_scores_rank_known_text_higher(spark):
    texts = [prose(80, i % 5) for i in range(60)] + ["", None]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = score_documents(frame(spark, texts), path).toPandas().set_index("id")
    held = got[got.held_out & (got.n_tokens == 81)]
    assert len(held) and (held.score / 81 > -4).all() and (held.n_known == 81).all()
    assert got.n_tokens[60] == got.n_tokens[61] == 1


def test_scores_and_notices_do_not_depend_on_partitions(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = frame(spark, [f"{prose(30 + i, i)}\nReleased under the {'MIT License' if i % 2 else 'BSD license'}." for i in range(40)])
    one, many = (score_documents(rows.repartition(n), path).toPandas().sort_values(["id", "score"]) for n in (1, 16))
    assert np.allclose(one.score, many.score, rtol=1e-5) and np.allclose(one.base_score, many.base_score)
    notices = [sorted(map(str, license_notices(rows.repartition(n)).collect())) for n in (1, 16)]
    assert notices[0] == notices[1] and len(notices[0]) == 41


def test_base_scores_match_plain_counts(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [(r.doc_id, [w.lower() for w in WORD.findall(r.text or "")] + [None]) for r in docs.collect()]
    held = {i: i is None or zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in texts}
    count = collections.Counter(w for i, words in texts if not held[i] for w in words)
    total, kinds = sum(count.values()), len(count)
    want = [(str(i), held[i], len(words), sum(count[w] > 0 for w in words), total, round(sum(
        np.log10((count[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words), 4)) for i, words in texts]
    got = [(str(r.id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4))
           for r in score_documents(docs, path).collect()]
    assert sorted(got) == sorted(want)
    assert score_documents(docs.limit(0), path).count() == 0


def test_token_files_with_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("denialkit.llm.token_files.BLOCK_TOKENS", 4)
    ids = [5, 6, 0, 0, 7, 8, 9, 1, 2, 3, 0, 4, 4]
    np.array(ids, "<u2").tofile(tmp_path / "a.bin")
    np.array([0], "<u2").tofile(tmp_path / "b.bin")
    (tmp_path / "c.bin").touch()
    got = count_file_tokens(spark, str(tmp_path), end_id=0, pattern="*.bin").orderBy("file", "document").collect()
    assert [tuple(r) for r in got] == [("a.bin", 0, 0, 2, True), ("a.bin", 1, 3, 0, True), ("a.bin", 2, 4, 6, True),
                                       ("a.bin", 3, 11, 2, False), ("b.bin", 0, 0, 0, True)]
