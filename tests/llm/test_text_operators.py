"""Each text operator against a brute-force version, on small rows made up for the test."""

from __future__ import annotations

import os
import random
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from riskflow.llm import blocks, decontamination, language_model, licenses, packing, quality_rules, simhash_dedup, substring_dedup, suffix_dedup, toxicity, url_templates

WORD = "[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Ids and texts with copies, shared passages, one long run of a character, and odd values."""
    random.seed(5)
    words = ["alpha", "be", "Gamma,", "délta", "eps.", "zeta", "eta\n", "theta", "io", "kappa"]
    text = lambda n: " ".join(random.choices(words, k=n))
    shared, long = text(90), text(3000)
    rows = [(k, text(random.randint(0, 120))) for k in range(20)]
    rows += [(20 + k, f"{text(30)} {shared} {text(20)}") for k in range(6)]
    rows += [(30, long), (31, long), (32, long[:4000]), (33, "a" * 500), (34, "a" * 300 + "b"), (35, ""), (36, None), (37, "  \n\t "), (38, "one"), (39, "one two")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", f"site{(i or 0) % 3}", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def kept_units(rows, units, window):
    first: dict[tuple, int] = {}
    for i, t in rows:
        u = units(t or "")
        for k in range(len(u) - window + 1):
            w = tuple(u[k:k + window])
            first[w] = min(first.get(w, i), i)
    out = {}
    for i, t in rows:
        u = units(t or "")
        gone = set()
        for k in range(len(u) - window + 1):
            if first[tuple(u[k:k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = [x for k, x in enumerate(u) if k not in gone]
    return out


def test_repeated_bytes(documents, rows):
    want = kept_units(rows, str.encode, 50)
    got = {r.doc_id: r for r in suffix_dedup.remove_repeated_bytes(documents, carried=("text", "lang")).collect()}
    assert {i: bytes(r.kept) for i, r in got.items()} == {i: bytes(u) for i, u in want.items()}
    assert all(r.carried.lang == "en" and len((r.carried.text or "").encode()) == len(r.kept) + sum(b - a for a, b in r.removed) for r in got.values())


def test_repeated_words(documents, rows):
    want = kept_units(rows, lambda t: re.findall(WORD, t), 50)
    got = {r.doc_id: r.kept for r in substring_dedup.remove_repeated_words(documents).collect()}
    assert got == {i: " ".join(u) for i, u in want.items()}


@pytest.fixture(scope="module")
def phrase_rows():
    """Two thousand made-up texts with one phrase, shorter than a window, among other words; some of them twice."""
    random.seed(11)
    word = lambda: "".join(random.choices("abcdefghij", k=4))
    phrase = " ".join(word() for _ in range(25))
    texts = [f"{' '.join(word() for _ in range(40))} {phrase} {' '.join(word() for _ in range(40))}" for _ in range(2000)]
    return list(enumerate([*texts, *texts[:100], *(t[100:] for t in texts[100:200])]))


def test_a_phrase_in_every_text_changes_no_result(spark, phrase_rows):
    docs = spark.createDataFrame(phrase_rows, "doc_id long, text string")
    want = kept_units(phrase_rows, str.split, 50)
    assert {r.doc_id: r.kept for r in substring_dedup.remove_repeated_words(docs).collect()} == {i: " ".join(u) for i, u in want.items()}
    want = kept_units(phrase_rows, str.encode, 50)
    assert {r.doc_id: bytes(r.kept) for r in suffix_dedup.remove_repeated_bytes(docs).collect()} == {i: bytes(u) for i, u in want.items()}


def test_no_minimiser_gathers_the_texts_around_a_common_phrase(phrase_rows):
    table = pa.table({"doc_id": [i for i, _ in phrase_rows], "text": [t for _, t in phrase_rows]})
    for runs_of in (lambda t: substring_dedup.word_runs(t, 50), lambda t: suffix_dedup.byte_runs(t, 50)):
        block = blocks._Block(table, runs_of, 4)
        used, code, _, _, _ = block.strings(np.arange(len(block.place)))
        key = block.place[used][np.unique(code, return_index=True)[1]]
        assert np.bincount(key).max() > 4 * blocks.SPLIT
        assert np.bincount(key[~block.hot()[key]]).max() < 4 * blocks.SPLIT


def test_rows_without_or_with_the_same_id_keep_their_text(spark):
    text = " ".join(f"w{k}" for k in range(80))
    docs = spark.createDataFrame([(None, text), (None, text), (7, text), (7, text)], "doc_id long, text string")
    for kept in (suffix_dedup.remove_repeated_bytes(docs), substring_dedup.remove_repeated_words(docs)):
        assert sorted((r.doc_id or 0, bool(r.kept)) for r in kept.collect()) == [(0, False), (0, False), (7, True), (7, True)]


def test_two_stage_order_is_the_suffix_order():
    random.seed(3)
    for text in (b"banana" * 40, b"a" * 200, bytes(random.choices(b"ab", k=400)), bytes(range(256))):
        data = np.concatenate([np.frombuffer(text, np.uint8), np.zeros(64, np.uint8)])
        order = suffix_dedup.two_stage_suffixes(data, len(text), np.ones(len(text), bool), 64).tolist()
        assert sorted(order) == list(range(len(text)))
        assert all(text[a:a + 50] <= text[b:b + 50] for a, b in zip(order, order[1:]))


def fingerprint(text: str) -> int:
    w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(w[k:k + 3]) for k in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(documents, rows):
    marks = {i: fingerprint(t or "") for i, t in rows}
    component = {i: i for i in marks}
    for _ in marks:
        component = {i: min(component[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 2) for i in marks}
    got = {r.doc_id: r for r in simhash_dedup.near_duplicates(documents).collect()}
    assert {i: r.fingerprint % 2 ** 64 for i, r in got.items()} == marks
    assert {i: r.component_id for i, r in got.items()} == component


def test_every_close_pair_meets_below_the_tree(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "SHARD", 64)
    random.seed(1)
    points = [random.getrandbits(64) for _ in range(600)]
    points += [p ^ 1 << random.randrange(64) ^ 1 << random.randrange(64) for p in points[:300]]
    points = sorted({p - 2 ** 64 if p >= 2 ** 63 else p for p in points})
    links = simhash_dedup.close_fingerprints(spark.createDataFrame([(p,) for p in points], "fingerprint long")).collect()
    joined = {frozenset(link) for link in links}
    close = {frozenset((a, b)) for k, a in enumerate(points) for b in points[k + 1:] if ((a ^ b) % 2 ** 64).bit_count() <= 2}
    assert close and joined == close


def test_packing_is_an_exact_round_trip(documents, rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack_documents(documents).collect()
    for i, t in rows:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, np.uint32) for p in own]).tolist()
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids + [packing.END_ID]
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert sum(p.length for p in own) <= packing.LENGTH


def test_cuts_cost_no_more_than_any_others():
    random.seed(2)
    for _ in range(30):
        position = np.cumsum([0, *random.choices(range(1, 60), k=14)])
        penalty = np.array(random.choices((1, 2, 17), k=len(position)))
        cost = [0.0]
        for i in range(1, len(position)):
            size = position[i] - position[:i]
            pad = np.where((size & (size - 1) == 0) & (size >= 64), 0, 128 - size)
            cost.append(min(c + p for c, p, s in zip(cost, pad, size, strict=True) if s <= 128) + penalty[i])
        cuts = packing.choose_cuts(position, penalty, 128)
        size = np.diff(cuts, prepend=0)
        pad = np.where((size & (size - 1) == 0) & (size >= 64), 0, 128 - size)
        assert pad.sum() + penalty[np.searchsorted(position, cuts)].sum() == cost[-1]


def test_language_model_counts_and_learning(spark, documents, rows):
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    tokens = lambda t: [*re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]
    count = Counter(w for i, t in rows if not held(i) for w in tokens(t))
    total, types = sum(count.values()), len(count)
    got = {r.doc_id: r for r in language_model.score_texts(documents, lambda i: F.crc32(i.cast("string")) % 7 == 2).collect()}
    for i, t in rows:
        own, r = tokens(t), got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(i), len(own), sum(count[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((count[w] + 1) / (total + types + 1)) for w in own))
        assert np.isfinite(r.score) and r.score < 0


def test_benchmark_items(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards quietly box five dozen jugs of ale"
    other = "nothing of this kind can be found in any item at all " * 3
    near = item.replace("ale", "wine")
    docs = spark.createDataFrame([(1, f"{other}{item.upper()}! {other}"), (2, other), (3, f"{other} {near}"), (4, None), (5, ""), (6, item[:40])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, item), (11, None), (12, ""), (13, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert set(found) == {(1, 10), (1, 13), (3, 10), (3, 13)}
    assert found[1, 10] == 1 and 0.8 <= found[3, 10] < 1


def test_quality_measures(documents, rows):
    got = {r.doc_id: r for r in quality_rules.judge_documents(documents).collect()}
    for i, t in rows:
        w = re.findall(WORD, t or "")
        windows = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        count = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if count[x] > 1 for j in range(5)}
        lines = [line for line in (t or "").split("\n") if re.search(WORD, line)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))


def test_sources_that_mostly_fail_go_as_a_whole(spark):
    good = " ".join(f"word{k}" for k in range(20))
    rows = [(k, "bad", "junk", None) for k in range(60)] + [(60, good, "junk", None), (61, good, "fine", None), (62, good, None, None)]
    rows += [(100 + k, good, f"site{k % 9}", None) for k in range(90)]
    got = {r.doc_id: r.kept for r in quality_rules.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")).collect()}
    assert not got[60] and got[61] and got[62] and got[150]


def test_url_rules_and_templates(spark):
    pages = [(k, f"http://shop.example.com/item/{k}") for k in range(40)] + [(100 + k, f"http://shop.example.com/spam/{100 + k}") for k in range(40)]
    pages += [(200, "HTTP://A.Example.ORG/es/1?x"), (201, "https://example.org/en/12#x"), (202, "http://notorg/x"), (203, None), (204, "no address"), (205, "http://b.org")]
    labels = [(k, 1, 0) for k in range(40)] + [(100 + k, 0, 1) for k in range(40)]
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block"}
    got = {r.page_id: r for r in url_templates.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), rules).collect()}
    assert [(got[k].host, got[k].path, got[k].rule) for k in range(200, 206)] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("notorg", "/x", None), ("", "", None), ("", "", None), ("b.org", "", None)]
    assert {got[k].verdict for k in range(40)} == {"allow"} and {got[100 + k].verdict for k in range(40)} == {"block"}


def test_one_bad_section_among_many(spark):
    places = [f"http://a.org/part{s}" for s in range(40)] + [f"http://b.org/{top}/part{s}" for top in ("item", "spam") for s in range(40)]
    places += [f"http://c.org/user{{}}/part{s}" for s in range(40)]
    bad = {"http://a.org/part7", "http://b.org/spam/part7", "http://c.org/user{}/part7"}
    pages = [(k, place.format(k) + f"/{k}", place in bad) for k, place in enumerate(place for place in places for _ in range(30))]
    labels = spark.createDataFrame([(k, int(not worse), 0) for k, _, worse in pages], "doc_id long, quality int, toxic int")
    got = url_templates.judge_urls(spark.createDataFrame([page[:2] for page in pages], "page_id long, url string"), labels, {"example.org/": "allow"}).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {k for k, _, worse in pages if worse}


def test_license_notices(spark):
    plain = "This paragraph tells of rivers and hills\nand of a driver's licence that was lost"
    docs = spark.createDataFrame([(1, plain + "\nReleased under the MIT License."), (2, plain), (3, "Licensed under the Apache License, Version 2.0.\n" + plain), (4, None), (5, "")], "doc_id long, text string")
    assert sorted((r.doc_id, r.family) for r in licenses.find_licenses(docs).collect()) == [(1, "MIT"), (3, "Apache-2.0")]


def test_license_texts_and_headers(spark):
    prose = "This paragraph tells of rivers and hills\nand of a driver's licence that was lost\n"
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n")
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software "
           "without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
           "persons to whom the Software is furnished to do so, subject to the following conditions:")
    bsd = ("Copyright (c) 2020, Someone\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:\n")
    texts = [prose + "All rights reserved.", prose + "CC-BY-SA 4.0", prose + gpl, gpl + prose, mit, prose + "\n".join(textwrap.wrap(mit, 60)), bsd + prose, prose,
             gpl.replace("GNU General", "GNU Lesser General"), "Licensed under the MIT License.\nLicensed under CC BY 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.family) for r in licenses.find_licenses(docs).collect()) == [
        (0, "All-rights-reserved"), (1, "CC-BY-SA"), (2, "GPL"), (3, "GPL"), (4, "MIT"), (5, "MIT"), (6, "All-rights-reserved"), (6, "BSD"), (8, "LGPL"), (9, "CC-BY"), (9, "MIT")]


def test_license_classifier_learns_from_every_other_line(spark):
    """Of all lines with a telling word pair, only those of notices are left out, also where a notice runs over several lines."""
    like = "The cat of the house slept under the old table"
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
           "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
    texts = [like] * 2500 + [f"{like} {k}th{chr(97 + k)}" for k in range(20)] + ["Released under the MIT License.", gpl, "Rivers and hills", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    other = licenses.other_paragraphs(licenses._with_share(licenses._candidates(docs)))
    copies = {r.paragraph: r.n for r in other.collect()}
    per_line = copies[like] // 2500
    assert per_line >= 1 and copies == {like: 2500 * per_line} | {f"{like} {k}th{chr(97 + k)}": per_line for k in range(20)}
    assert sorted((r.doc_id, r.family) for r in licenses.find_licenses(docs).collect()) == [(2520, "MIT"), (2521, "GPL")]


def test_toxicity_of_documents_not_learned_from(spark):
    random.seed(4)
    # Insults here are made up for the test.
    text = lambda bad: " ".join(random.choices([f"word{chr(97 + k)}" for k in range(26)], k=30) + (random.sample(["idiot", "stupid", "trash"], 2) if bad else []))
    rows = [(k, text(k % 4 == 0)) for k in range(600)] + [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r.toxic for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(got[k] == (k % 4 == 0) for k in range(400, 600)) and not got[600] and not got[601]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string")
    results = [suffix_dedup.remove_repeated_bytes(docs), substring_dedup.remove_repeated_words(docs), simhash_dedup.near_duplicates(docs), packing.pack_documents(docs),
               language_model.score_texts(docs, lambda i: i == 0), quality_rules.judge_documents(docs), url_templates.judge_urls(pages, labels, {"org/": "allow"}),
               licenses.find_licenses(docs), toxicity.score_toxicity(docs, labels), decontamination.find_benchmark_items(docs, spark.createDataFrame([], "item_id long, text string"))]
    assert [result.count() for result in results] == [0] * len(results)
