"""Text scores: word frequencies against a plain count, the attention model against slopes by differences and on made-up texts."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import attention, text_scores
from quarry.llm.sentencepiece_codec import MODEL_FILE
from quarry.llm.toxicity import fold

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
DOCS = "doc_id long, text string, score string"


def _held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def _base(rows):
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None] for _, text, _ in rows]
    counts = collections.Counter(t for row, found in zip(rows, tokens, strict=True) if not _held_out(row[0]) for t in found)
    total, distinct = sum(counts.values()), len(counts)
    chance = {t: math.log10((counts[t] + 0.5) / (total + 0.5 * (distinct + 1))) for found in tokens for t in found}
    return [
        (i, _held_out(i), len(found), sum(counts[t] > 0 for t in found), total, sum(chance[t] for t in found))
        for (i, *_), found in zip(rows, tokens, strict=True)
    ]


def test_base_scores_equal_a_plain_count_and_word_order_matters_to_the_model(spark, monkeypatch):
    monkeypatch.setattr(text_scores, "HOT_WORDS", 20)  # most words take the way of rare ones
    rng = random.Random(5)
    # Made-up sentences with a fixed word order.
    sentences = [f"the {rng.choice(['red', 'old', 'new'])} {rng.choice(['house', 'boat', 'road'])} is near a {rng.choice(['lake', 'hill'])}" for _ in range(900)]
    rows = [(i, " . ".join(sentences[i:i + 3]), None) for i in range(900)]
    rows += [(1000 + i, " ".join(reversed(rows[i][1].split(" "))), None) for i in range(4000) if i < 900 and _held_out(1000 + i)]
    rows += [(3000, None, None), (3001, "", None), (3002, "Ünseen WORDS\tonly here", None), (None, "no id", None), (None, "no id", None)]
    rows += [(3003, "long " * 30_000, None), (3003, "x" * 20_000, None)]
    found = text_scores.score_texts(spark.createDataFrame(rows, DOCS), fold("doc_id", 5) == 1, MODEL).collect()
    key = lambda r: (str(r[0]), r[2], r[5])
    for got, want in zip(sorted(found, key=key), sorted(_base(rows), key=key), strict=True):
        assert tuple(got)[:5] == want[:5]
        assert got["base_score"] == pytest.approx(want[5], rel=1e-9)
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in found)
    held = [r for r in found if r["held_out"] and r["n_tokens"] > 20]
    plain = [r["score"] for r in held if r["doc_id"] < 1000]
    turned = [r["score"] for r in held if 1000 <= r["doc_id"] < 3000]
    assert np.mean(plain) > 0.5 * np.mean(turned)
    assert np.mean(plain) > np.mean([r["base_score"] for r in held if r["doc_id"] < 1000])


def test_words_are_counted_apart_for_training_and_all_texts(monkeypatch):
    monkeypatch.setattr(text_scores, "COUNTED_WORDS", 5)
    # Made-up texts, some without words.
    texts, held_out = ["a b a", None, "B c", "", "a a a a a a", "c d"], [False, False, True, True, False, True]
    for n in (1, 2, 6):
        batches = [pa.record_batch({"text": pa.array(texts[i:i + n], pa.string()), "held_out": held_out[i:i + n]}) for i in range(0, 6, n)]
        found = collections.defaultdict(lambda: np.zeros(2, int))
        for batch in text_scores._count(iter(batches)):
            assert len(set(batch["word"].to_pylist())) == batch.num_rows
            for row in batch.to_pylist():
                found[row["word"]] += row["uses"], row["anywhere"]
        assert sorted(map(tuple, found.values())) == [(0, 1), (0, 2), (1, 2), (8, 8)]


def test_tables_without_texts_to_learn_from(spark):
    empty = spark.createDataFrame([], DOCS)
    assert text_scores.score_texts(empty, F.lit(False), MODEL).collect() == []
    one = text_scores.score_texts(spark.createDataFrame([(1, "a b", None)], DOCS), F.lit(True), MODEL).first()
    assert (one["n_tokens"], one["n_known"], one["train_tokens"]) == (3, 0, 0)
    assert one["base_score"] == pytest.approx(0.0)


def _model():
    rng = np.random.default_rng(0)
    symbols = attention.choose_symbols(rng.integers(0, 50, 2000))
    w = {name: values.astype(np.float64) for name, values in attention.first_parameters(symbols, np.ones(2000)).items()}
    w["place"] += rng.normal(scale=0.3, size=w["place"].shape)
    ids = rng.integers(0, 2000, 90)
    return w, symbols, attention.blocks(symbols.of[ids], symbols.of[np.roll(ids, -1)], np.array([0, 40, 41, 90]))


def test_slopes_equal_differences():
    w, _, (x, y, begins, _) = _model()
    loss = lambda w: -attention.log_chances(w, x, y, begins)[y.ravel() >= 0].mean()
    for name, slope in attention.gradients(w, x, y, begins).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        sides = []
        for step in (1e-5, -1e-5):
            moved = {n: v.copy() for n, v in w.items()}
            moved[name][at] += step
            sides.append(loss(moved))
        assert slope[at] == pytest.approx((sides[0] - sides[1]) / 2e-5, rel=1e-3, abs=1e-9)


def test_chances_add_up_and_later_ids_do_not_matter():
    w, _, (x, y, begins, _) = _model()
    every = np.arange(attention.SYMBOLS)
    chances = [attention.log_chances(w, x[:1], np.full_like(x[:1], s), begins[:1])[3] for s in every]
    assert np.exp(chances).sum() == pytest.approx(1.0)
    changed = x.copy()
    changed[1, 8:] = 7
    before, after = (attention.log_chances(w, z, y, begins).reshape(x.shape) for z in (x, changed))
    assert np.allclose(before[1, :8], after[1, :8]) and np.allclose(before[0], after[0])
    assert not np.allclose(before[2], after[2])  # the next block sees this one


def test_rows_are_scored_alike_however_many_are_scored_at_once(monkeypatch):
    w, _, (x, y, begins, _) = _model()
    whole = attention.log_chances(w, x, y, begins)
    monkeypatch.setattr(attention, "SCORED_BLOCKS", 2)
    assert np.allclose(attention.log_chances(w, x, y, begins), whole)


def test_the_model_learns_from_every_id_of_the_training_texts(spark):
    # Made-up texts, one of them longer than several runs.
    texts = ["some words of a text", "", None, " ".join(f"word{i}" for i in range(3_000))]
    docs = spark.createDataFrame([(t, False) for t in texts] + [("kept out", True)], "text string, held_out boolean")
    with open(MODEL, "rb") as file:
        model = file.read()
    processor = text_scores.Encoder(model).processor
    wanted = collections.Counter(i for t in texts for i in [*processor.encode(t or ""), processor.eos_id()])
    runs = [r["ids"] for r in text_scores.training_runs(docs, model).collect()]
    assert len(runs) > len(texts) and max(map(len, runs)) <= text_scores.RUN_IDS + 1
    assert collections.Counter(i for run in runs for i in run[1:]) == wanted


def test_hidden_ids_weigh_exactly_nothing():
    w, _, (x, _, begins, _) = _model()
    w = {name: values.astype(np.float32) for name, values in w.items()}
    assert np.exp(attention.HIDE + attention.HIGHEST) == 0
    weights = attention._forward(w, attention._sides(w)[0], x, begins)[1]
    later = np.arange(2 * attention.BLOCK) > np.arange(attention.BLOCK)[:, None] + attention.BLOCK
    assert (weights[:, later] == 0).all() and (weights[begins, :, :attention.BLOCK] == 0).all()
