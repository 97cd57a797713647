"""N-best segmentations, round trips and linked vectors compared with brute force."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from shoppulse.llm import piece_tokenizer
from shoppulse.llm.piece_tokenizer import (Encoder, decode_pieces, edges_into, encode_pieces, fit_probabilities, load_vocabulary,
                                             n_best)
from shoppulse.llm.vector_duplicates import vector_duplicates

ODD_TEXTS = [None, "", " ", "\n\n", "a", "Hello  world\n é ▁x \U0001f600\x00", "   lead and trail   ", "z" * 3000,
             "naïve café 梦想 déjà-vu", "tab\tand\r\nreturn", "the the the the"]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def all_paths(vocabulary, data: bytes):
    into = edges_into(vocabulary, data)

    def back(at):
        if at == 0:
            yield 0.0, []
        for start, piece in into[at]:
            for score, ids in back(start):
                yield score + vocabulary.scores[piece], [*ids, piece]

    return sorted(back(len(data)), key=lambda x: -x[0])


@pytest.mark.parametrize("text", [" cat", " thé", "  a b", " of\nit", " xq▁"])
def test_n_best_is_exhaustive_search(vocabulary, text):
    data = text.encode()
    want = all_paths(vocabulary, data)[:12]
    got = n_best(vocabulary, data, 12)
    assert [round(s, 6) for s, _ in got] == [round(s, 6) for s, _ in want]
    assert all(b"".join(vocabulary.pieces[i] for i in ids) == data for _, ids in got)
    assert len({tuple(ids) for _, ids in got}) == len(got)


def test_whole_texts_have_the_same_n_best(vocabulary):
    rng = random.Random(3)
    texts = ["".join(rng.choice("the of an é \n") for _ in range(40)) for _ in range(30)]
    for text, (ids, score, others) in zip(texts, Encoder(vocabulary, 4).encode([t.encode() for t in texts])):
        want = n_best(vocabulary, b" " + text.encode(), 4)
        assert np.allclose([score, *[x["score"] for x in others]], [s for s, _ in want])
        for other in others:
            changed = ids.tolist()
            for e in reversed(other["edits"]):
                changed[e["at"]:e["at"] + e["n"]] = e["ids"]
            assert b"".join(vocabulary.pieces[i] for i in changed) == b" " + text.encode()
            assert np.isclose(vocabulary.scores[changed].sum(), other["score"])


def test_places_are_read_on_only_while_a_piece_may_match(vocabulary, monkeypatch):
    hashed, mix = [], piece_tokenizer.mix
    monkeypatch.setattr(piece_tokenizer, "mix", lambda x: hashed.append(len(x)) or mix(x))
    word = bytes(random.Random(4).choices(b"qxzjkvw0123456789", k=20_000))
    ids, counts, _, _ = piece_tokenizer.encode_segments(vocabulary, [word])
    assert b"".join(vocabulary.pieces[i] for i in ids) == word and len(ids) == counts[0]
    assert sum(hashed) < 5 * len(word)


def test_encoding_many_segments_takes_little_memory(vocabulary):
    draw = random.Random(6)
    segments = [b" " + bytes(draw.choices(b"etaoinshrdlu", k=draw.randint(3, 15))) for _ in range(50_000)]
    tracemalloc.start()
    try:
        ids, counts, _, _ = piece_tokenizer.encode_segments(vocabulary, segments)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert b"".join(vocabulary.pieces[i] for i in ids) == b"".join(segments) and counts.sum() == len(ids)
    assert peak < 60 * sum(map(len, segments))


def test_round_trip(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, ids array<int>")
    rows = decode_pieces(encode_pieces(docs, vocabulary), vocabulary).collect()
    assert {r["doc_id"]: r["decoded"] for r in rows} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert encode_pieces(docs.limit(0), vocabulary).count() == 0


def test_learned_probabilities_keep_common_words_whole(spark, vocabulary):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet")
    fitted = fit_probabilities(docs, vocabulary)
    pieces = [fitted.pieces[i] for i in Encoder(fitted, 1).encode([b"The time of the people"])[0][0]]
    assert pieces == [b" The", b" time", b" of", b" the", b" people"]
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    theirs = sum(len(model.encode(r.text or "")) for r in docs.select("text").collect())
    ours = encode_pieces(docs, fitted, 1).agg(F.sum(F.size("ids"))).first()[0]
    assert ours <= 1.02 * theirs
    assert np.isfinite(fit_probabilities(docs.limit(0), vocabulary).scores).all()


def test_decoding_odd_ids(spark, vocabulary):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [1, 99_999, -4, None, 2])], "k int, ids array<int>")
    assert [r["decoded"] for r in decode_pieces(rows, vocabulary).collect()] == ["", "", ""]


def test_vectors(spark):
    rng = np.random.default_rng(4)
    rows: list[tuple[int | None, list | None]] = []
    for size in (1, 2, 5, 60):
        for _ in range(6 if size < 60 else 1):
            centre = rng.normal(size=24)
            rows += [(0, (centre + rng.normal(size=24) * rng.choice([0, 0.1, 0.2, 0.25])).tolist()) for _ in range(size)]
    rows += [(0, rows[3][1])] * 4 + [(0, [3 * x for x in rows[3][1]]), (0, (-np.array(rows[3][1])).tolist())]
    rows += [(0, None), (0, []), (0, [0.0] * 24), (0, [float("nan")] * 24), (0, [1.0, None]), (0, [float("inf")] * 24), (0, [1.0, 2.0])]
    ids = rng.permutation(1000)[:len(rows)].tolist()
    vectors = {i: v for i, (_, v) in zip(ids, rows)}
    good = {i: np.array(v) / np.linalg.norm(v) for i, v in vectors.items()
            if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: {j for j in good if i in good and i != j and len(good[i]) == len(good[j]) and good[i] @ good[j] >= 0.95} for i in vectors}
    label = {i: i for i in vectors}
    for _ in vectors:
        for i in vectors:
            label[i] = min([label[i], *(label[j] for j in links[i])])
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_duplicates(frame).collect()}
    want = {i: (len(links[i]), label[i], label[i] == i) for i in vectors}
    assert set(got) == set(want)
    found, there = sum(x[0] for x in got.values()), sum(x[0] for x in want.values())
    assert 0.99 * there <= found <= there
    assert {i: x[1:] for i, x in got.items()} == {i: x[1:] for i, x in want.items()}


def test_vectors_without_ids_and_without_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert vector_duplicates(spark.createDataFrame([], schema)).count() == 0
    assert [tuple(r) for r in vector_duplicates(spark.createDataFrame([(None, [1.0]), (4, [2.0])], schema)).orderBy("vec_id").collect()] == [
        (None, 0, None, True), (4, 0, 4, True)]
