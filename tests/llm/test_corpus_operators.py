"""Corpus operators against brute-force versions, round trips and held-out labels, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quarry.llm import (
    decontamination, exact_duplicates, licenses, near_duplicates, quality, sentencepiece_codec, sharding, token_counts,
    toxicity, url_filter,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL_FILE)
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.RANK_FILE)


def _words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Random texts with exact and near copies, a shared passage, blanks, nulls and a very long one."""
    rng = random.Random(4)
    found = [" ".join(_words(rng, rng.randint(1, 80))) for _ in range(60)]
    passage = " ".join(_words(rng, 50))
    found += [f"{' '.join(_words(rng, rng.randint(2, 30)))} {passage}" for _ in range(30)]
    base = _words(rng, 120)
    for _ in range(40):
        copy = list(base)
        for _ in range(rng.randint(0, 5)):
            copy[rng.randrange(len(copy))] = "changed"
        found.append(" ".join(copy))
    return [*found, *found[:10], found[3].upper(), None, "", "  \n\t ", "One word", " ".join(_words(rng, 20_000)), None]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0], None, None, 1), (None, "no id", None, None, 1)], DOCS).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def _groups(texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    parent = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((_root(parent, i), _root(parent, j)))
                parent[high] = low
    return [(i, len(sets[i]), _root(parent, i)) for i in range(len(texts))]


def _root(parent, i):
    while parent[i] != i:
        i = parent[i]
    return i


def test_near_duplicates_equal_all_pairs(docs, texts, none):
    found = near_duplicates.near_duplicate_groups(docs.where("doc_id is not null")).collect()
    assert sorted(map(tuple, found)) == _groups(texts)
    assert near_duplicates.near_duplicate_groups(none).isEmpty()


def test_texts_that_share_many_cells_are_compared_in_one(spark):
    shared = [(key, text, 100) for key in range(50) for text in (1, 2)] + [(99, 1, 100), (99, 3, 100)]
    cells = spark.createDataFrame(shared, "key long, set_id long, size int")
    known = spark.createDataFrame([], "node long, component long")
    sketches = spark.createDataFrame([(text, [0] * 8) for text in (1, 2, 3)], "set_id long, bits array<long>")
    apart = near_duplicates._still_apart(cells, known, sketches)
    assert sorted((r.key, r.set_id) for r in apart.collect()) == [(0, 1), (0, 2), (99, 1), (99, 3)]
    assert sorted(map(tuple, near_duplicates._all_allowed(apart).collect())) == [(1, 2), (1, 3)]


def test_near_duplicate_filter_keeps_one_of_each_group(docs, texts):
    kept = near_duplicates.drop_near_duplicates(docs.where("doc_id is not null"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c if n else i for i, n, c in _groups(texts)})


def test_near_duplicate_filter_judges_rows_of_a_repeated_id_apart(spark):
    copied = "one text that two rows hold in full"
    rows = spark.createDataFrame([(3, copied), (5, copied), (5, "quite another text with the same id")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates.drop_near_duplicates(rows).collect())) == sorted([(3, copied), (5, "quite another text with the same id")])


def test_exact_duplicates_and_later_batches(spark, docs, none):
    index = exact_duplicates.new_index(spark)
    first = exact_duplicates.exact_duplicates(docs, index).collect()
    newest, size = {}, {}
    for row in docs.collect():
        digest = hashlib.sha256((row.text or "").encode()).hexdigest()
        newest[digest] = max(newest.get(digest, -1), -1 if row.doc_id is None else row.doc_id)
        size[digest] = size.get(digest, 0) + 1
    assert len(first) == docs.count()
    assert {(r.text_sha256, -1 if r.keep_id is None else r.keep_id, r.group_size) for r in first} == {(d, newest[d], size[d]) for d in size}
    assert sum(r.kept for r in first) == len(size)
    again = exact_duplicates.exact_duplicates(docs, index).collect()
    assert sorted(map(str, again)) == sorted(map(str, first))
    later = docs.where("doc_id is not null").withColumn("doc_id", F.col("doc_id") + 1000)
    assert not any(r.kept for r in exact_duplicates.exact_duplicates(later, index).collect() if newest[r.text_sha256] >= 0)
    assert exact_duplicates.exact_duplicates(none, index).isEmpty()


def test_exact_filter_keeps_one_row_of_identical_rows(spark, docs):
    twice = docs.unionAll(docs)
    kept = exact_duplicates.drop_exact_duplicates(twice, exact_duplicates.new_index(spark))
    assert kept.columns == docs.columns
    assert kept.count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_shards_are_even_and_numbered_without_gaps(spark, none):
    rows = [(None if i % 3 == 0 else i, "x" * (i % 50), "en", "hot" if i % 3 else f"s{i}", None) for i in range(3000)]
    dealt = sharding.balanced_shards(spark.createDataFrame(rows, DOCS), 6, sharding.document_dimensions()).collect()
    sizes, slots = {}, {}
    for r in dealt:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(sizes) == list(range(6)) and max(sizes.values()) - min(sizes.values()) < 200
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(r.text_crc32 for r in dealt) == sorted(zlib.crc32(r[1].encode()) for r in rows)
    assert sharding.balanced_shards(none, 6, sharding.document_dimensions()).isEmpty()


def test_license_places_equal_a_word_by_word_search(spark, none):
    rows = [
        "All rights reserved. (c) ALL RIGHTS reserved", "CC-BY 4.0 and cc by", "GNU General Public License!", "general public use",
        "Licensed under the Apache License, Version 2.0.", "under the apache tree", None, "", "rights reserved all rights", "x " * 5000 + "cc by",
    ]
    frame = spark.createDataFrame([(i, t, 7) for i, t in enumerate(rows)], "doc_id long, text string, score int")
    found = {r.doc_id: r for r in licenses.scan_licenses(frame).collect()}
    for i, text in enumerate(rows):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [k for p in licenses.PHRASES for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        assert (found[i].n_words, found[i].n_base) == (len(words), len(places))
        assert (found[i].first_word, found[i].last_word) == (min(places, default=None), max(places, default=None))
    assert found[4].labels == "apache" and found[5].labels == "" and found[1].base_labels == "cc-by"
    assert licenses.scan_licenses(none).isEmpty()


def test_common_license_wordings_are_labelled(spark):
    rows = {
        "Released under the terms of the MIT License": "mit", "Apache License, Version 2.0": "apache",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
        "This project is licensed under the MIT license.": "mit", "the MIT license is short": "", "They read the Apache license aloud": "",
        "Licensed to you under the terms and conditions of the Apache License, Version 2.0": "apache",
    }
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert {r.text: r.labels for r in licenses.scan_licenses(frame).collect()} == rows


def test_benchmark_items_are_found_with_replaced_words(spark, none):
    rng = random.Random(8)
    item, other = _words(rng, 30), _words(rng, 30)
    changed = [w if i % 9 else "changed" for i, w in enumerate(item)]
    rows = [
        (1, " ".join(_words(rng, 40) + item + _words(rng, 5))), (2, ", ".join(changed).upper()), (3, " ".join(_words(rng, 300))),
        (4, " ".join(item[:8] + _words(rng, 30))), (5, None), (6, " ".join(item[8:])), (None, " ".join(other)),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, "too short"), (None, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.shared_words, r.first_word) for r in decontamination.benchmark_overlaps(frame, bench).collect()}
    assert found == {(1, 1): (30, 40), (2, 1): (26, 0), (6, 1): (22, -8), (None, 2): (30, 0)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(frame, bench).collect()) == [3, 4, 5]
    assert decontamination.benchmark_overlaps(none, bench).isEmpty()


def test_parts_of_benchmark_items_are_found(spark):
    rng = random.Random(9)
    long, item = _words(rng, 300), _words(rng, 42)
    rows = [
        (1, " ".join(_words(rng, 20) + long[150:250] + _words(rng, 20))),
        (2, " ".join([*item[:14], "more", *item[14:28], "more", *item[28:]])),
        (3, " ".join(_words(rng, 20) + long[150:162] + _words(rng, 20))),
    ]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, " ".join(long)), (2, " ".join(item))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.shared_words for r in decontamination.benchmark_overlaps(frame, bench).collect()}
    assert found.keys() == {(1, 1), (2, 2)} and found[1, 1] >= 100 and found[2, 2] >= 14
    assert [r.doc_id for r in decontamination.drop_contaminated(frame, bench).collect()] == [3]


def test_short_benchmark_items_are_found_word_for_word(spark):
    # Questions and answers are made up for the test.
    rows = [(1, "He asked: who wrote Emma? Nobody knew."), (2, "Who wrote Emma"), (3, "who wrote to Emma"), (4, "Emma"), (5, "x " * 30 + "who wrote emma")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Who wrote Emma?"), (2, "one two three four five six seven eight nine"), (3, "?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.shared_words, r.first_word) for r in decontamination.benchmark_overlaps(frame, bench).collect()}
    assert found == {(1, 1, 3, 2), (2, 1, 3, 0), (5, 1, 3, 30)}


def test_token_counts_add_up_to_the_whole_encoding(docs, texts, none):
    encoding, _ = token_counts._encoding(open(RANKS, "rb").read())
    for crossing in ("first", "last"):
        lines = docs.where("doc_id is not null").unionAll(none)
        found = token_counts.section_token_counts(lines, RANKS, crossing).groupBy("doc_id").agg(F.sum("n_tokens"), F.sum("n_bytes"))
        expected = {(i, len(encoding.encode_ordinary(t or "")), len((t or "").encode())) for i, t in enumerate(texts)}
        assert set(map(tuple, found.collect())) == expected


def test_ids_equal_the_whole_text_encoding_and_decode_back(spark, texts):
    odd = [*texts, "a  b", " lead", "trail ", "x ▁ y", "▁", " ", "\n\n", "naïve 𝛼 日本語"]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(odd)], "doc_id long, text string, decoded int")
    rows = sentencepiece_codec.decode_texts(sentencepiece_codec.encode_texts(frame, MODEL), MODEL).collect()
    processor = SentencePieceProcessor(model_file=MODEL)
    assert all(r.token_ids == processor.encode(odd[r.doc_id] or "") for r in rows)
    assert all(r.decoded == (odd[r.doc_id] or "").replace("▁", " ") for r in rows)


def test_url_rules_and_models(spark):
    # Addresses are made up for the test.
    rows = ["http://A.Example.org/es/1?x", "https://example.org/en/12", "x.org/a", None, "", "http://b.com/de/#t", "http://org/", "http://notorg/es/"]
    good = [f"http://news{i}.org/story/{i}" for i in range(200)]
    bad = [f"http://zzz{i}.com/de/qqq{i}" for i in range(200)]
    free = ["http://news7.net/story/5", "http://zzz5.net/xx/qqq5"]
    frame = spark.createDataFrame(list(enumerate(rows + good + bad + free)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge_urls(frame).collect()}
    assert [found[i].rule for i in range(8)] == ["example.org/es/", "example.org/en/1", None, None, None, "com/de/", "org/", None]
    assert (found[0].host, found[0].path, found[2].host, found[3].path) == ("a.example.org", "/es/1", "", "")
    assert [found[408 + i].verdict for i in (0, 1)] == ["allow", "block"]
    assert url_filter.judge_urls(frame.limit(0)).isEmpty()


def test_url_models_tell_single_digits_and_letter_case_apart(spark):
    # Addresses are made up for the test.
    for blocked, allowed in (("1", "7"), ("Q", "q")):
        rules = (url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "org", f"/en/{blocked}"))
        known = [f"http://site.org/en/{c}{i}" for i in range(200, 300) if i != 251 for c in (blocked, allowed)]
        free = [f"http://site.net/en/{allowed}251", f"http://site.net/en/{blocked}251", f"HTTP://Site.NET/en/{blocked}251"]
        frame = spark.createDataFrame(list(enumerate(free + known)), "page_id long, url string")
        found = {r.page_id: r for r in url_filter.judge_urls(frame, rules).collect()}
        assert [found[i].verdict for i in range(3)] == ["allow", "block", "block"]
        assert found[1].score == found[2].score


def test_maximal_segments_equal_a_full_search():
    rng = np.random.default_rng(1)
    for _ in range(200):
        places = np.flatnonzero(rng.random(25) < 0.4).tolist()
        gains = rng.uniform(0.1, 2, len(places)).tolist()
        scores = np.full(25, -0.6)
        scores[places] = gains

        def search(low, high):
            """The best segment first, then those left and right of it."""
            best = max(((scores[i:j].sum(), i - j, i, j) for i in range(low, high) for j in range(i + 1, high + 1)), default=(0,))
            return [] if best[0] <= 0 else [*search(low, best[2]), (best[2], best[3] - 1), *search(best[3], high)]

        assert [(a, b) for _, a, b in toxicity.maximal_segments(places, gains, 0.6)] == search(0, 25)


def _labelled(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        words, bad, poor = _words(rng, 60), i % 4 == 0, i % 3 == 0
        if bad:
            words[10:12] = ["vile", "insult"]  # stands for a toxic passage
        rows.append((i, " ".join(w + "***" if poor else w for w in words), int(bad), int(not poor)))
    rows += [(1000, None, None, None), (1001, "", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_toxicity_and_quality_on_texts_without_labels(spark):
    rows = _labelled(spark)
    known = rows.where("doc_id % 5 != 0")
    model = toxicity.train_toxicity(rows.select("doc_id", "text"), known.select("doc_id", "toxic"))
    toxic = toxicity.find_toxic_passages(rows, model).collect()
    assert np.mean([(r.toxicity >= 0.3) == bool(r.toxic) for r in toxic if r.doc_id % 5 == 0]) > 0.97
    assert {(p.first_word, p.last_word) for r in toxic if r.toxic for p in r.toxic_passages} == {(10, 11)}
    scores = {r.doc_id: r.score for r in quality.score_quality(rows.select("doc_id", "text"), known.select("doc_id", "quality")).collect()}
    assert len(scores) == 602
    assert np.mean([(scores[r.doc_id] >= 0.5) == bool(r.quality) for r in toxic if r.doc_id % 5 == 0 and r.quality is not None]) > 0.97
    empty = rows.limit(0)
    assert toxicity.find_toxic_passages(empty, toxicity.train_toxicity(empty, empty)).isEmpty()
    assert quality.score_quality(empty, empty).isEmpty()
