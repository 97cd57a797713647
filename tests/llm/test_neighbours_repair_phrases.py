"""Neighbour search, conversation repair and collocations against direct versions, on made-up rows."""

from __future__ import annotations

import heapq
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoppulse.llm.collocations import ROW, Numbers, mine_collocations, write_in_numbers
from shoppulse.llm.conversation_repair import repair_conversations
from shoppulse.llm.neighbour_graph import nearest_neighbours

VECTORS = "vec_id long, embedding array<float>, score double, id string"


def test_neighbours_reach_nine_tenths_of_the_true_ones(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))  # of different lengths
    x[100:160] = x[100]  # equal vectors
    rows = [(i, [float(v) for v in np.float32(row)], 0.5, "x") for i, row in enumerate(x)]
    odd = [(5000, None, 0.0, None), (5020, [], 0.0, None), (5040, [0.0] * 16, 0.0, None), (5060, [None] * 16, 0.0, None),
           (5080, [float("nan")] * 16, 0.0, None), (5100, [float("inf")] + [0.0] * 15, 0.0, None), (None, [1.0] * 16, 0.0, None), rows[3]]
    table = spark.createDataFrame(rows + odd, VECTORS)
    got = defaultdict(list)
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        assert r.rank == len(got[r.query_id]) + 1
        got[r.query_id].append((r.vec_id, r.score))
    exact = np.float32(x).astype(float)
    assert sorted(got) == list(range(0, 1500, 20))
    hits = []
    for q, found in got.items():
        scores = exact @ exact[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(len(x)), -scores))[:10]
        hits.append(len({i for i, _ in found} & set(best.tolist())) / 10)
        assert all(abs(s - scores[i]) < 1e-9 for i, s in found)
    assert np.mean(hits) >= 0.9


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 0.0, ""), (1, [0.5, 1.0], 0.0, ""), (2, [-1.0], 0.0, "")], VECTORS)
    got = [(r.rank, r.vec_id, r.score) for r in nearest_neighbours(few, few.where("vec_id = 0")).orderBy("rank").collect()]
    assert got == [(1, 1, 0.5), (2, 2, -1.0)]
    none = few.where("false")
    assert nearest_neighbours(none, none).collect() == []


def cheapest_repair(rows):
    """Shortest path over rows and states; the least (cost, edits) comes out first."""
    follows = lambda state: 3 if state == 2 else 2
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, edits, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            return cost, edits, out
        if (i, state) in done:
            continue
        done.add((i, state))
        after = follows(state)
        role = {2: "user", 3: "assistant"}[after]
        heapq.heappush(heap, (cost + 2, edits + "I", i, after, (*out, (role, ""))))
        if i < len(rows):
            name, text, fault = rows[i]
            heapq.heappush(heap, (cost + 3, edits + "D", i + 1, state, out))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(heap, (cost + 2 + extra, edits + "R", i + 1, after, (*out, (role, text))))
                kept = {"s": 1, "u": 2, "a": 3}.get(name[:1])
                if kept and (kept == after or (state, kept) == (0, 1)):
                    heapq.heappush(heap, (cost + extra, edits + "K", i + 1, kept, (*out, (name, text))))


def test_repair_is_the_cheapest(spark):
    # Invented turns; conversation 7 is long, some turns are null, repeated or out of order.
    draw = random.Random(9)
    rows = []
    for conv in range(40):
        for turn in range(300 if conv == 7 else draw.randrange(1, 9)):
            text = draw.choice(["", " \t", None, "Yes.", "No!\n", "cut off", f"Text {draw.randrange(99)}?"])
            rows.append((conv, draw.choice([turn, turn, turn, None, turn + 2]), draw.choice(["system", "user", "user", "assistant", "tool", None]), text, turn))
    rows += draw.sample(rows, 20)
    report, repaired = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, number int"))
    turns = defaultdict(list)
    for r in repaired.orderBy("conv_id", "place").collect():
        turns[r.conv_id].append((r.role, r.text))
    for r in report.collect():
        mine = sorted(((t is not None, t or 0, role or " ", " " if text is None else text) for c, t, role, text, _ in rows if c == r.conv_id))
        seen, marked, faults = set(), [], Counter()
        for _, _, role, text in mine:
            end = text.strip(" \t\n\r\x0b\x0c")[-1:]
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
            seen.add((role, text))
            marked.append((role, text, fault))
            faults[fault] += 1
        cost, edits, out = cheapest_repair(marked)
        assert (r.cost, r.audit, turns[r.conv_id]) == (cost, edits, list(out))
        assert (r.blank, r.duplicate, r.truncated) == (faults["blank"], faults["duplicate"], faults["truncated"])
        numbers = [t for has, t, *_ in mine if has]
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    assert report.count() == 40
    empty = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert [t.count() for t in empty] == [0, 0]


def direct_collocations(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall("[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts[lang].update(tuple(w[i:i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        inside = {p[i:j] for p, n in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and n >= f[p[i:j]]}
        scored = []
        for p, n in candidates.items():
            if p not in inside:
                score, k = min((1000 * n * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -n, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -n, l, r, words[lang], -score) for i, (score, n, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("numbered", [1 << 18, 5])
def test_collocations(spark, numbered):
    # Invented words; with 5 numbers most words and phrases are known by their hashes.
    draw = random.Random(2)
    names = ["ka", "Lo", "mi", "nu", "été", "x\x00y", "ro"]
    text = lambda: "".join(draw.choice(names) + draw.choice([" ", " ", " ", "\t ", ". ", "\n", "; KA lo mi nu "]) for _ in range(60))
    rows = [(draw.choice(["aa", "bb", None]), text()) for _ in range(60)] + [("aa", None), (None, ""), ("cc", "ka"), ("aa", "ka lo " * 3000)]
    docs = spark.createDataFrame([(*r, 1, "w") for r in rows], "lang string, text string, n int, word string")
    got = sorted(tuple(r) for r in mine_collocations(docs, least=10, top=30, numbered=numbered).collect())
    assert got == direct_collocations(rows, 10, 30) and got
    assert mine_collocations(docs.where("false")).collect() == []


def test_texts_in_numbers_have_small_rows(spark):
    # Invented words, in one partition; Arrow and Parquet hold thousands of rows at once.
    docs = spark.range(0, 3000, 1, 1).selectExpr("'aa' lang", "cast(repeat(concat('w', id, ' '), 50) as binary) text")
    written = write_in_numbers(docs, Numbers(np.zeros(0, np.int64), False))
    sizes = [r["size"] for r in written.select("size").collect()]
    assert sum(sizes) == 3000 * 51 * 8 and max(sizes) <= 8 * (ROW + 51)
