"""Duplicate removal compared with brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from shoppulse.operators.components import connected_components
from shoppulse.llm.near_duplicates import id_filter, near_duplicates
from shoppulse.llm.repeated_lines import line_report
from shoppulse.llm.repeated_passages import passage_report, run_hashes, window_fingerprints

WORD = re.compile("[^\x20\x09-\x0d]+")


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def made_up_texts() -> list[tuple[int, str | None]]:
    """Random words with copies, edited copies, shared lines and passages, and odd texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared_line, passage = prose(12), prose(60)
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "two words", "x" * 50_000, "\n" + "-" * 45 + "\n\n"]
    for i in range(40):
        texts.append("\n".join([prose(70), f"  {shared_line.upper() if i % 3 == 0 else shared_line}\t", prose(25)]))
    for i in range(12):
        texts.append(prose(30) + " " + passage + "\n" + prose(20 + i))
    base = prose(150).split()
    for edits in range(60):
        words = list(base)
        for _ in range(edits // 3):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [texts[10]] * 5 + [prose(49), prose(50)]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", "y", 1, 2) for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, component_id string, n int, start int").repartition(5)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_lines(docs, texts):
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    for i, t in texts:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    gone = {k: max(v) for k, v in holders.items() if len(k) >= 40 and len(v) >= 5}
    want = set()
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if gone.get(key(x), i) == i]
        want.add((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert any(x[2] for x in want)
    assert {tuple(r) for r in line_report(docs).collect()} == want


def test_passages(docs, texts):
    first = {}
    for i, t in sorted(texts):
        words = WORD.findall(t or "")
        for s in range(len(words) - 49):
            first.setdefault(tuple(words[s:s + 50]), i)
    want = set()
    for i, t in texts:
        words = WORD.findall(t or "")
        gone = {s + k for s in range(len(words) - 49) if first[tuple(words[s:s + 50])] < i for k in range(50)}
        want.add((i, len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert sum(x[2] > 0 for x in want) > 10
    assert {tuple(r) for r in passage_report(docs).collect()} == want


def test_passages_of_rows_that_share_an_id(spark):
    passage = [f"p{i}" for i in range(60)]
    rows = [(1, " ".join(passage)), (2, " ".join(["a"] * 9 + passage)), (2, "short"), (2, " ".join(passage)), (None, " ".join(passage))]
    got = passage_report(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_words", "n_removed")
    assert sorted(tuple(r) for r in got.where("doc_id is not null").collect()) == [(1, 60, 0), (2, 1, 0), (2, 60, 60), (2, 69, 60)]
    assert [tuple(r) for r in got.where("doc_id is null").collect()] == [(None, 60, 0)]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, texts, size):
    sets = {}
    for i, t in texts:
        words = WORD.findall(lower(t or ""))
        sets[i] = ({tuple(words[k:k + size]) for k in range(len(words) - size + 1)} or {tuple(words)}) if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and label[b] < label[a]:
                    label[a], changed = label[b], True
    want = {(i, len(sets[i]), label[i], label[i] == i) for i in sets}
    got = {tuple(r) for r in near_duplicates(docs, shingle_words=size).collect()}
    assert got == want


def test_groups_that_only_shortened_copies_join(spark):
    """Two large groups of edited copies, about 0.6 alike, that one shortened copy of each joins."""
    common, ends = [f"c{i}" for i in range(450)], [[f"{g}{i}" for i in range(150)] for g in "xy"]
    rng = random.Random(3)
    texts = []
    for end in ends:
        for copy in range(150):
            words = common + end
            for at in rng.sample(range(600), 2):
                words[at] = f"e{copy}"
            texts.append(" ".join(words))
        texts.append(" ".join(common + end[:50]))
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle_words=2)
    assert {r["component_id"] for r in got.collect()} == {0}


def test_copies_whose_lists_are_full_of_other_texts(spark):
    """Pairs of near copies among many texts that are put together from the same sentences."""
    rng = random.Random(4)
    sentences = [" ".join(f"s{i}w{k}" for k in range(12)) for i in range(40)]
    texts = []
    for _ in range(200):
        chosen = sorted(rng.sample(range(40), 20))
        texts.append(" ".join(sentences[i] for i in chosen))
        texts.append(" ".join(sentences[i] for i in chosen[:-1]))
    got = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle_words=2)
    assert {(r["doc_id"], r["component_id"]) for r in got.collect()} == {(i, i - i % 2) for i in range(400)}


def test_components(spark):
    rng = np.random.default_rng(1)
    chain = [(i, i + 1) for i in range(0, 40)]
    extra = [(int(a) + 100, int(b) + 100) for a, b in rng.integers(0, 80, (50, 2))]
    edges = chain + extra + [(7, 7)]
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert got == {n: label[n] for n in linked}


def test_jobs_of_a_filter_do_not_follow_the_partitions(spark):
    settings = {"spark.sql.shuffle.partitions": "60", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    tracker = spark.sparkContext.statusTracker()
    seen = set(tracker.getJobIdsForGroup(None))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert id_filter(spark.range(1000).withColumnRenamed("id", "doc_id")).any()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert 0 < len(set(tracker.getJobIdsForGroup(None)) - seen) < 20


@pytest.mark.parametrize("run", [line_report, passage_report, near_duplicates])
def test_empty_tables_and_rows_without_id(spark, run):
    schema = "doc_id long, text string, text2 string"
    assert run(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c", None), (None, None, None), (3, "a b c", None), (3, "a b c", None)]
    assert run(spark.createDataFrame(rows, schema)).count() == 4


def test_window_hashes_depend_on_content_only():
    h = np.random.default_rng(2).integers(0, 1 << 63, 200).astype(np.uint64)
    for size in (2, 7, 8, 50):
        all_runs = run_hashes(h, size, np.uint64(0x9E3779B97F4A7C15))
        assert len(all_runs) == 201 - size
        assert all_runs[30] == run_hashes(h[30:30 + size], size, np.uint64(0x9E3779B97F4A7C15))[0]
    prints = window_fingerprints(h, 50)
    assert len(prints) == 151 and prints[60] == window_fingerprints(h[60:110], 50)[0]
