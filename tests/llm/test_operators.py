"""Corpus operators on small made-up tables, against brute force where it exists."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from perilstack.llm.contamination import find_contamination
from perilstack.llm.language import detect_languages
from perilstack.llm.licenses import NOTICES, find_licenses
from perilstack.llm.mixing import mixing_rates
from perilstack.llm.near_duplicates import (SIMILAR_FROM, Rarity, near_duplicate_classes,
                                            similar_texts, similarity)
from perilstack.llm.passages import repeated_paragraphs
from perilstack.llm.quality import score_quality
from perilstack.llm.repeats import remove_repeats
from perilstack.llm.topk import exact_top_k, scaled_to_integers
from perilstack.llm.toxicity import score_toxicity

SCHEMA = "doc_id long, text string, lang string, component string, key string"
WORDS = ["".join(random.Random(i).choices("abcdefghijklm", k=6)) for i in range(400)]


def prose(seed: int, n: int = 60) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def table(spark, texts: dict, lang: str | None = "en"):
    """Documents with further columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, lang, "x", None) for i, t in texts.items()], SCHEMA)


def test_near_duplicates_form_classes_and_blank_texts_stand_alone(spark):
    base = prose(1)
    edited = base[:58] + ["other", "end"]
    texts = {5: " ".join(base), 9: " ".join(base).upper(), 7: " ".join(edited),
             8: " ".join(prose(2)), 3: None, 4: "", 6: "..."}
    docs = table(spark, texts)
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs.union(docs)).collect()}
    assert found == {5: 5, 9: 5, 7: 5, 8: 8, 3: 3, 4: 4, 6: 6}
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_edited_copies_form_the_classes_of_all_pairs(spark):
    """Copies of one text, each with its own share of made-up words put in."""
    base, texts = prose(31, 150), {}
    for i in range(60):
        words = list(base)
        for place in random.Random(i).sample(range(150), i % 9):
            words[place] = f"new{i % 50}x{place}"
        texts[i] = " ".join(words)
    rarity = Rarity(np.zeros(0, np.uint64), np.zeros(0, np.int64), len(texts))
    pairs = [(a, b) for a in texts for b in texts if a < b]
    close = similarity(*(pa.array([texts[pair[k]] for pair in pairs]) for k in (0, 1)), rarity)
    expected = {i: i for i in texts}
    for (a, b), value in zip(pairs, close, strict=True):
        if value >= SIMILAR_FROM and expected[a] != expected[b]:
            low, high = sorted((expected[a], expected[b]))
            expected = {i: low if c == high else c for i, c in expected.items()}
    assert 1 < len(set(expected.values())) < 60
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(table(spark, texts)).collect()}
    assert found == expected


def test_many_edited_copies_form_the_classes_of_all_pairs(spark):
    """Copies of one text with made-up words in a stretch; long stretches are like shorter ones only."""
    base, texts = prose(33, 120), {}
    for i in range(3000):
        kind = i % 40
        size = random.Random(i).choice([6, 34, 36] if kind % 4 == 0 else [6, 14, 22, 30])
        words, start = list(base), kind * 2
        words[start:start + size] = [f"new{kind}x{place}" for place in range(size)]
        texts[i] = " ".join([*words, f"end{i}"])
    column = pa.array(texts.values())
    close = similar_texts(column, column, Rarity(np.zeros(0, np.uint64), np.zeros(0, np.int64), 1))
    some = np.random.Generator(np.random.PCG64(1)).integers(0, 3000, (2, 2000))
    pairs = similarity(*(column.take(pa.array(side)) for side in some),
                       Rarity(np.zeros(0, np.uint64), np.zeros(0, np.int64), 1))
    assert (close[some[0], some[1]] == (pairs >= SIMILAR_FROM)).all()
    expected, before = np.arange(3000), None
    while before is None or (expected != before).any():
        before, expected = expected, np.where(close, expected, 3000).min(axis=1)
    assert len(set(expected)) > 1
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(table(spark, texts)).collect()}
    assert found == dict(enumerate(expected))


def test_texts_with_like_shingle_sets_but_unlike_weights_are_near_duplicates(spark):
    """Lines repeated three times; and copies of a common text with a quarter of new words added."""
    lines = [" ".join(prose(s, 40)) for s in range(60, 66)]
    texts = {1: "\n".join(lines), 2: "\n".join([*lines, *lines, *lines])}
    common = prose(34, 204)
    texts |= {i: " ".join(common + prose(i, 48)) for i in range(100, 130)}
    texts |= {99: " ".join(common)} | {i: " ".join(prose(i, 200)) for i in range(200, 260)}
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(table(spark, texts)).collect()}
    assert found == {i: 1 if i < 3 else 99 if i < 200 else i for i in texts}


def kept_by_brute_force(texts: dict) -> dict:
    seen, kept = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = set()
        for p in range(len(data) - 99):
            window = data[p:p + 100]
            gone |= set(range(p, p + 100)) if window in seen else set()
            seen.add(window)
        kept[i] = bytes(b for p, b in enumerate(data) if p not in gone)
    return kept


def test_repeats_equal_brute_force(spark):
    shared = " ".join(prose(3, 30))
    texts = {i: " ".join(prose(i + 50, 12)) + shared[i:] + " é" * (i % 3) for i in range(12)}
    texts |= {20: "ab" * 300, 21: "ab" * 120, 22: None, 23: "", 24: texts[3], 25: "\0" * 250}
    rows = remove_repeats(table(spark, texts)).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == kept_by_brute_force(texts)


def test_repeated_rows_do_not_remove_each_other(spark):
    docs = table(spark, {1: " ".join(prose(4))})
    assert [r.n_spans for r in remove_repeats(docs.union(docs)).collect()] == [0, 0]


def test_paragraph_copied_into_another_text_is_found(spark):
    passage = ". ".join(" ".join(prose(s, 12)) for s in (11, 12, 13, 14, 15)) + ". "
    texts = {1: " ".join(prose(21, 20)) + ". " + passage, 2: " ".join(prose(22, 9)) + " " + passage,
             3: " ".join(prose(23, 90)), 4: None}
    found = repeated_paragraphs(table(spark, texts)).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in found} == {(2, 1)}
    assert sum(r["size"] for r in found) > 0.7 * len(passage)


def test_repeated_short_lines_are_found_between_other_sentences(spark):
    lines = "\n".join(" ".join(prose(s, 5)) for s in range(300, 312)) + "\n"
    other = "\n".join(" ".join(prose(s, 4)) for s in range(320, 330)) + "\n"
    texts = {1: lines + " ".join(prose(341, 15)) + ".", 2: lines + " ".join(prose(342, 15)) + ".",
             3: other + lines + " ".join(prose(343, 15)) + ".", 4: " ".join(prose(344, 9)) + ". " + lines}
    found = repeated_paragraphs(table(spark, texts)).collect()
    sizes = {i: sum(r["size"] for r in found if r.doc_id == i) for i in texts}
    assert sizes[1] == 0 and sizes[2] == len(lines)
    assert min(sizes[3], sizes[4]) > 0.6 * len(lines)


def test_benchmark_items_are_found_with_edits(spark):
    item = " ".join(prose(31, 30))
    edited = item.replace(item[50], "z", 1).replace(" ", "\n", 3)
    texts = {1: "x y " + item + " z", 2: "intro " + edited, 3: " ".join(prose(32, 80)), 4: None, 5: item[:60]}
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "?!"), (None, item)],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_contamination(table(spark, texts), benchmark).collect()}
    assert found == {(1, 7), (2, 7)}
    assert find_contamination(table(spark, texts), benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_whole_words(spark):
    rng = random.Random(8)
    texts = {i: rng.choice([" ", ", ", "\n"]).join(rng.choices(["A", "b", "ab", "ba?", "é"], k=rng.randrange(9)))
             for i in range(200)} | {900: None, 901: "", 902: "ab"}
    items = {1: "a b", 2: "AB", 3: "é", 4: "ab.", 5: "b a ba é", 6: "abab", 7: " "}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")

    def plain(text):
        return f" {' '.join(re.findall('[a-z0-9é]+', (text or '').lower()))} "

    expected = {(d, i) for d, text in texts.items() for i, item in items.items()
                if plain(item).strip() and plain(item) in plain(text)}
    found = {(r.doc_id, r.item_id) for r in find_contamination(table(spark, texts), benchmark).collect()}
    assert found == expected


def test_license_notices(spark):
    words = " ".join(prose(41, 50))
    texts = {1: f"{words}\nReleased under the MIT License.", 2: f"licensed under cc by-nc 4.0 {words}",
             3: words, 4: None, 5: "MIT License", 6: "All rights reserved.",
             7: f"{words} (c) all rights\nRESERVED {words}", 8: "all rights are reserved"}
    found = {(r.doc_id, r.license) for r in find_licenses(table(spark, texts)).collect()}
    assert found == {(1, "MIT"), (2, "CC-BY-NC-4.0"), (6, "reserved-short"), (7, "reserved-short")}


def test_license_notices_in_other_words(spark):
    texts = {1: "Licensed under the MIT License", 2: "// SPDX-License-Identifier: MIT",
             3: "Released under the Apache license, version 2.0", 4: "SPDX-License-Identifier: GPL-3.0-or-later"}
    found = {(r.doc_id, r.license) for r in find_licenses(table(spark, texts)).collect()}
    assert found == {(1, "MIT"), (2, "SPDX-MIT"), (3, "Apache-2.0"), (4, "SPDX-GPL-3.0")}


def test_long_notices_are_found_with_a_changed_word(spark):
    texts, expected = {}, set()
    for name in ("MIT-text", "Apache-text", "GPL-text"):
        words = NOTICES[name].split()
        for at in range(2, len(words), 6):
            changed = [*prose(at, 10 + at), *words[:at], "thing", *words[at + 1:], *prose(at + 1, 20)]
            expected.add((len(texts), name))
            texts[len(texts)] = " ".join(changed)
    found = {(r.doc_id, r.license) for r in find_licenses(table(spark, texts)).collect()}
    assert len(found & expected) >= 0.9 * len(expected)


def test_top_k_skips_broken_vectors(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.5, 0.5]), (2, [None, 1.0]), (3, None), (4, [float("nan"), 1.0]),
            (5, [0.5, 0.5]), (5, [0.5, 0.5])]
    vectors = scaled_to_integers(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = [tuple(r) for r in exact_top_k(vectors, F.col("vec_id") == 0, 5).orderBy("rank").collect()]
    assert found == [(0, 1, 1, 192 * 256 - 16384), (0, 2, 5, 192 * 256 - 16384)] or \
        found == [(0, 1, 1, 256 * 128 + 128 * 128), (0, 2, 5, 256 * 128 + 128 * 128)]


def test_top_k_never_broadcasts_the_copies_of_its_query_blocks(spark):
    vectors = spark.range(60).select(F.col("id").alias("vec_id"), F.array("id", F.lit(1).cast("long")).alias("vector"))
    found = exact_top_k(vectors, F.col("vec_id") == 7, 2)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r.vec_id for r in found.orderBy("rank").collect()] == [59, 58]


@pytest.mark.parametrize("score, label", [(score_quality, "quality"), (score_toxicity, "toxic")])
def test_scorers_separate_held_out_labels(spark, score, label):
    """Made-up insults mark toxic texts, symbols mark bad ones."""
    texts, marks = {}, []
    for i in range(160):
        marked = i % 2 == 0
        words = prose(i + 500, 40)
        if marked:
            words[5:8] = ["grumbo", "grumbo", "snarfle"]
            words[10:] = [w + "&&&" for w in words[10:]]
        texts[i] = " ".join(words)
        marks.append((i, int(marked == (label == "toxic"))))
    labels = spark.createDataFrame([*marks, (None, 1), (3, None)], f"doc_id long, {label} int")
    docs = table(spark, texts | {900: None, 901: ""})
    scores = {r.doc_id: r.score for r in score(docs, labels, F.col("doc_id") % 4 < 2).collect()}
    right = [(scores[i] >= 0.3) == bool(y) for i, y in marks if i % 4 >= 2]
    assert sum(right) / len(right) > 0.95
    assert 0 <= scores[900] == scores[901] <= 1
    assert score(docs, labels.limit(0), F.lit(True)).count() == len(texts) + 2


def test_languages_and_mixing(spark):
    """Two made-up languages with their own words."""
    one, two = WORDS[:200], WORDS[200:]
    texts = {i: " ".join(random.Random(i).choices(one if i % 4 else two, k=50)) for i in range(80)}
    docs = (table(spark, texts | {99: None})
            .withColumn("lang", F.when(F.col("doc_id") % 4 == 0, "fr").otherwise("en")))
    rates = {r.doc_id: r for r in mixing_rates(docs, {"en": 0.5, "fr": 0.5}).collect()}
    assert abs(rates[1].rate - 1) < 0.05 and abs(rates[4].rate - 3) < 0.1
    assert rates[99].rate == 1
    pages = spark.createDataFrame(
        [(1, "http://a.example/fr/x", f'<html lang="fr"><p>{texts[4]}</p>'), (2, None, f"<p>{texts[5]}</p>"),
         (3, "http://b.example/", None)], "page_id long, url string, html string")
    found = {r.page_id: r.language for r in detect_languages(pages, docs).collect()}
    assert found[1] == "fr" and found[2] == "en" and len(found) == 3


def test_domains_without_a_target_are_used_once(spark):
    """Three made-up languages with their own words, of which one has no target."""
    texts = {i: " ".join(random.Random(i).choices(WORDS[i % 3 * 130:][:130], k=50)) for i in range(90)}
    docs = (table(spark, texts)
            .withColumn("lang", F.element_at(F.array(*map(F.lit, ["en", "fr", "it"])),
                                             (F.col("doc_id") % 3 + 1).cast("int"))))
    rates = {r.doc_id: r.rate for r in mixing_rates(docs, {"en": 0.5, "fr": 0.5}).collect()}
    assert all(abs(rate - 1) < 0.1 for rate in rates.values())
