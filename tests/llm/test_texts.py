"""Languages, language model, licences, benchmark leaks, archive records and the pipeline on small rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import random
import re
import zlib
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from shoppulse.llm.contamination import find_benchmark_items
from shoppulse.llm.language_id import fit, language_report, logits, softmax
from shoppulse.llm.language_model import (CLASSES, STATE, Trainer, class_log_likelihoods, new_weights, score_report,
                                          window_gradients)
from shoppulse.llm.license_scan import scan_licenses
from shoppulse.llm.warc_derivatives import build_record, derive_records, parse_records, read_responses

WORD = re.compile("[^\x20\x09-\x0d]+")
LICENCE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def made_up_prose(rng: random.Random, lang: str, n: int) -> str:
    """Invented words with each language's typical letters."""
    parts = {"xx": ["tha", "ing", "wh", "er", "on"], "yy": ["éau", "que", "oi", "ç", "eux"], "zz": ["ung", "ß", "sch", "ü", "ein"]}[lang]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


def test_language_training_with_very_long_texts():
    rng = random.Random(3)
    rows = [(made_up_prose(rng, lang, 20_000 if i % 10 == 0 else 30), lang) for i in range(60) for lang in ("xx", "yy", "zz")]
    model = fit(*map(list, zip(*rows)))
    assert np.isfinite(model.table).all() and np.isfinite(model.bias).all()
    for lang in ("xx", "yy", "zz"):
        for words in (10, 5_000):
            p = softmax(model.sharpness * logits(model, made_up_prose(rng, lang, words)))
            assert model.languages[p.argmax()] == lang and p.max() >= model.least_score


def test_languages(spark):
    rng = random.Random(1)
    rows = [(i, made_up_prose(rng, lang := ("xx", "yy", "zz")[i % 3], rng.randint(3, 80)), lang, 0.5) for i in range(300)]
    rows += [(300, None, "xx", None), (301, "", None, None), (302, "123 !?", "yy", None), (303, rows[1][1], None, None),
             (304, "éau que " * 60_000, None, None)]
    got = {r["doc_id"]: r for r in language_report(spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")).collect()}
    assert len(got) == len(rows)
    assert all(r["held_out"] == (crc32(str(i).encode()) % 4 == 2) for i, r in got.items())
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert [got[i]["lang_pred"] for i in range(300, 305)] == ["und", "und", "und", "yy", "yy"]
    held = [got[i]["lang_pred"] == lang for i, _, lang, _ in rows[:300] if got[i]["held_out"]]
    assert sum(held) >= 0.97 * len(held)
    assert language_report(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
    assert language_report(spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")).first()["lang_pred"] == "und"


def test_base_scores_and_held_out_likelihood(spark):
    rng = random.Random(2)
    rows = [(i, made_up_prose(rng, ("xx", "yy", "zz")[i % 3], rng.randint(0, 60)), 1) for i in range(400)] + [(400, None, 1), (401, "", 1)]
    learned: Counter = Counter()
    token_lists = {i: [*WORD.findall(lower(t or "")), "\n"] for i, t, _ in rows}
    for i, own in token_lists.items():
        if crc32(str(i).encode()) % 5 != 1:
            learned.update(own)
    n, v = sum(learned.values()), len(learned)
    got = {r["doc_id"]: r for r in score_report(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")).collect()}
    assert len(got) == len(rows)
    for i, own in token_lists.items():
        base = sum(math.log10((learned[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)
        r = got[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            crc32(str(i).encode()) % 5 == 1, len(own), sum(learned[t] > 0 for t in own), n)
        assert math.isclose(r["base_score"], base, abs_tol=1e-6) and r["score"] < 0
    held = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)
    assert score_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_network_learns_from_whole_texts(spark):
    """A few long texts are enough to learn which word follows which."""
    rows = [(i, "yes no " * (2000 + i)) for i in range(12)]
    got = score_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r["score"] > 0.2 * r["base_score"] for r in got)


def test_context_beats_constant_class_shares():
    """On texts not learned from, the network gains on fixed shares of the classes."""
    rng = np.random.default_rng(8)

    def text() -> np.ndarray:  # a made-up language: each class is mostly followed by the next one
        jumps = np.where(rng.random(rng.integers(20, 200)) < 0.8, 1, rng.integers(0, 30, 1))
        return (np.cumsum(jumps) % 30).astype(np.uint8)

    learned, held_out = [text() for _ in range(600)], [text() for _ in range(50)]
    shares = (np.bincount(np.concatenate(learned), minlength=CLASSES) + 0.5) / (sum(map(len, learned)) + 0.5 * CLASSES)
    trainer = Trainer(new_weights(shares), 0.01)
    trainer.learn(iter(learned), 64)
    constant = sum(np.log(shares[x]).sum() for x in held_out)
    assert class_log_likelihoods(trainer.weights, held_out).sum() > 0.8 * constant


def test_long_texts_are_read_beside_short_ones():
    """A long text that comes last doesn't add a step for each of its windows."""
    rng = np.random.default_rng(6)
    texts = [rng.integers(0, CLASSES, n).astype(np.uint8) for n in [160] * 60 + [3200]]
    trainer = Trainer(new_weights(np.full(CLASSES, 1 / CLASSES)), 0.01)
    assert trainer.learn(iter(texts), 4) == sum(map(len, texts))
    assert trainer.steps == 200  # 16 tokens of each of 4 texts at a time: the 3,200 tokens of the long one are the longest way


def test_probabilities_of_all_classes_add_up():
    rng = np.random.default_rng(9)
    weights = {k: v + rng.normal(size=v.shape).astype(np.float32) for k, v in new_weights(np.full(CLASSES, 1 / CLASSES)).items()}
    texts = [np.array([3, i], np.uint8) for i in range(CLASSES)]
    first = class_log_likelihoods(weights, [np.array([3], np.uint8)])[0]
    assert math.isclose(np.exp(class_log_likelihoods(weights, texts) - first).sum(), 1, rel_tol=1e-4)


def test_gradients_match_differences():
    rng = np.random.default_rng(3)
    weights = {k: v.astype(np.float64) + rng.normal(size=v.shape) * 0.1 for k, v in new_weights(np.full(CLASSES, 1 / CLASSES)).items()}
    last, truth = rng.integers(0, CLASSES, (2, 5, 3))
    state, real = rng.normal(size=(3, STATE)), np.ones((5, 3))
    _, grads, _ = window_gradients(weights, state, last, truth, real)
    for name, value in weights.items():
        for _ in range(4):
            at = tuple(rng.integers(0, s) for s in value.shape) if name != "input" else (last[1, 0], int(rng.integers(0, value.shape[1])))
            old, losses = value[at], []
            for shift in (1e-5, -1e-5):
                value[at] = old + shift
                losses.append(window_gradients(weights, state, last, truth, real)[0])
            value[at] = old
            assert math.isclose((losses[0] - losses[1]) / 2e-5, grads[name][at], rel_tol=1e-3, abs_tol=1e-8)


def test_state_runs_through_whole_texts():
    rng = np.random.default_rng(5)
    weights = {k: v + rng.normal(size=v.shape).astype(np.float32) * 0.2 for k, v in new_weights(np.full(CLASSES, 1 / CLASSES)).items()}
    texts = [rng.integers(0, CLASSES, n).astype(np.uint8) for n in (7, 1, 90, 7)]
    together = class_log_likelihoods(weights, texts)
    for text, total in zip(texts, together):
        last, truth = np.append(CLASSES, text[:-1]).astype(np.int64)[:, None], text.astype(np.int64)[:, None]
        mean, _, _ = window_gradients(weights, np.zeros((1, STATE), np.float32), last, truth, np.ones(truth.shape))
        assert math.isclose(-mean * len(text), total, rel_tol=1e-4)


def test_licences(spark):
    texts = [None, "", "Under the MIT License.", "under the under the mit license, CC-BY/nc 4.0", "the Apache License, Version 2.0",
             "apache licenses version 2", "mit license under the", "UNDER THE MİT LICENSE", "x under\n\nthe\tmit-license " * 3,
             "Permission is hereby granted, free of charge, to any person obtaining a copy", "license " * 5000]
    base = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    got = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(
        [(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, words string")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = LICENCE_WORD.findall(lower(text or ""))
        places = [(s, label) for phrase, label in base.items() for s in range(len(words)) if words[s:s + len(phrase.split())] == phrase.split()]
        starts, labels, r = [s for s, _ in places], {x for _, x in places}, got[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert labels <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
    assert got[9]["labels"] == "mit-grant" and got[9]["score"] == 1
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_benchmark_leaks(spark):
    rng = random.Random(6)
    prose = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = {i: prose(rng.randint(15, 60)) for i in range(30)} | {30: ["only", "three", "words"], 31: []}
    texts = {}
    for i in range(30):
        passage = list(items[i])
        if i % 3 == 1:
            passage[-1] = "other"
        if i % 3 == 2:
            passage[len(passage) // 3:len(passage) // 3 + 3] = ["quite", "different", "now"]
        texts[i] = " ".join([*prose(rng.choice([0, 30])), *passage, *prose(rng.choice([0, 30]))]).upper()
    texts |= {40: "here are only three words", 41: "only three", 42: None, 43: "", 44: " ".join(items[0][:8] + prose(40))}

    def similarity(item, window):
        size = min(5, len(item))
        a, b = (Counter(tuple(x[k:k + size]) for k in range(len(x) - size + 1)) for x in (item, window))
        return sum((a & b).values()) / sum((a | b).values())

    want = set()
    for i, text in texts.items():
        words = WORD.findall(lower(text or ""))
        for j, item in items.items():
            windows = [words[s:s + len(item)] for s in range(max(1, len(words) - len(item) + 1))] if item and words else []
            if any(similarity(item, x) >= 0.8 for x in windows if len(x) >= min(5, len(item))):
                want.add((i, j))
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in items.items()] + [(50, None), (None, "a b c")], "item_id long, text string")
    got = find_benchmark_items(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(got) == len(want) and len(want) > 15
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == find_benchmark_items(docs.limit(0), benchmark).count() == 0


def test_archive_records(spark, tmp_path):
    # A made-up response of a site that does not exist.
    page = ("<html><head><title>A &amp; B</title><script>var x='<p>no</p>'</script></head><body><h1>Héad</h1>"
            "<p>one <b>two</b><p>3 &lt; 4<!-- hidden --><a href='/next?a=1&amp;b=2'>next</a></body></html>").encode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Odd: 1\r\nX-Odd: 2\r\n\r\n" + page
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://site.example/a/", "WARC-Date": "2026-01-01T00:00:00Z"}
    (tmp_path / "a.warc").write_bytes(build_record({"WARC-Type": "warcinfo"}, b"x") + build_record(headers, block))
    rows = derive_records(read_responses(spark, str(tmp_path))).collect()
    assert [r["record_type"] for r in rows] == ["metadata", "conversion"]
    sha = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    for r in rows:
        (fields, data), = parse_records(bytes(r["record"]))
        assert data.decode() == r["block"] and fields["WARC-Block-Digest"] == sha(data) == r["block_digest"]
        assert fields["WARC-Refers-To"] == "<urn:uuid:1>" and fields["WARC-Date"] == headers["WARC-Date"]
        assert fields["WARC-Payload-Digest"] == sha(page) and fields["WARC-Target-URI"] == headers["WARC-Target-URI"]
    assert rows[1]["block"] == "A & B\nHéad\none two\n3 < 4next"
    assert "outlink: http://site.example/next?a=1&b=2" in rows[0]["block"] and "http-x-odd: 1, 2" in rows[0]["block"]
    assert rows[1]["record_id"] in rows[0]["block"]
    odd = spark.createDataFrame([(None, None, 1), ({}, b"", 2), ({"WARC-Date": None}, b"\xff\x00", 3)], "headers map<string,string>, block binary, record int")
    assert derive_records(odd).count() == 6 and derive_records(odd.limit(0)).count() == 0


def test_pipeline(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf0001), "stage")
        sizes.append(docs.count())
        if name != "pieces":
            assert docs.columns == columns
    assert sizes == sorted(sizes, reverse=True) and sizes[0] > sizes[-1] > 0.6 * sizes[0]
    assert corpus_pipeline.run(spark, sf0001).count() == sizes[-1]


@pytest.mark.parametrize("pack,encoding", [(lambda x: x, ""), (gzip.compress, "gzip"), (zlib.compress, "deflate"),
                                           (lambda x: zlib.compress(x)[2:-4], "deflate")])
def test_archived_bodies_in_chunks_and_packed(spark, tmp_path, pack, encoding):
    """A made-up page whose headers are in lower case and whose body was sent in two chunks."""
    body = pack("<title>Tëst</title><p>one</p><p>two</p>".encode())
    chunks = b"".join(b"%x;x=1\r\n%s\r\n" % (len(x), x) for x in (body[:9], body[9:])) + b"0\r\n\r\n"
    block = f"HTTP/1.1 200 OK\r\ntransfer-encoding: chunked\r\ncontent-encoding: {encoding}\r\n\r\n".encode() + chunks
    record = b"WARC/1.0\r\nwarc-type: response\r\nwarc-target-uri: http://a.example/\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    (tmp_path / "a.warc").write_bytes(record)
    rows = {r["record_type"]: r for r in derive_records(read_responses(spark, str(tmp_path))).collect()}
    assert rows["conversion"]["block"] == "Tëst\none\ntwo" and rows["metadata"]["target_uri"] == "http://a.example/"
