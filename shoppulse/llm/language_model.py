"""Log-likelihood of documents under a gated recurrent language model.

The output is factored: from its state, the network predicts the group of the next
token and then the token's class within that group, so that a step costs two
small softmaxes.  The most frequent words are classes of their own; all others
are classed by their first two bytes, so an unseen word has a class as well.
Among the words of such a class, shares come from counts over all learning
documents; absolute discounting leaves room for unseen words, and all shares add
up to one.

* Counts: words are hashed and counted per task, then summed by Spark.
* Network: it reads every learning document from start to end.  In each round,
  tasks, whose number grows with the texts, go through their share with truncated
  backpropagation from the same weights, carrying the state from one window to
  the next, and the driver averages the few weights.
* Scores: each document runs through the network once from start to end.  The
  counts of frequent words, a table of bounded size, are known to every task;
  those of all other words are joined.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import mix, split_words, texts_as_bytes, word_hashes
from shoppulse.sources.intermediate import stored

STATE = 32
SPELLING_CLASSES = 64
FREQUENT_CLASSES = 79
END_CLASS = SPELLING_CLASSES + FREQUENT_CLASSES
CLASSES = END_CLASS + 1
#: Classes are numbered so that each run of this many is a group, and there are as many groups.
GROUP = 12
#: The hash of the end token; no word holds a line break.
END = xxhash.xxh3_64_intdigest(b"\n")
SHARED_WORDS = 1 << 19
WINDOW = 16
TOKENS_PER_TRAINER = 1 << 20
TEXTS_AT_ONCE = 256
TEXT_BYTES_AT_ONCE = 1 << 23


@dataclass
class WordClasses:
    """Sorted hashes of the most frequent words, each with its own class."""

    words: np.ndarray

    def of(self, hashes: np.ndarray, spelling: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.where(hashes == np.uint64(END), END_CLASS, spelling).astype(np.uint8)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        own = np.where(self.words[at] == hashes, SPELLING_CLASSES + at, spelling)
        return np.where(hashes == np.uint64(END), END_CLASS, own).astype(np.uint8)


@dataclass
class Tokens:
    """The tokens of some texts as numbers of their different words, the end token being 0.

    ``hashes`` and ``spelling`` (the classes by spelling) have a row for each
    different word, ``numbers`` one for each token, ``lengths`` one for each text.
    """

    hashes: np.ndarray
    spelling: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray


def read_tokens(texts: Iterable[bytes | None]) -> Iterator[Tokens]:
    """Lower-cased words and an end token for each text, for some megabytes of text at a time."""
    size, parts = 0, []
    seen: defaultdict[bytes, int] = defaultdict(count(1).__next__)

    def finished() -> Tokens:
        starts = b"".join([w[:2].ljust(2) for w in seen])
        spelling = mix(np.frombuffer(starts, np.uint16).astype(np.uint64)) % np.uint64(SPELLING_CLASSES)
        return Tokens(np.append(np.uint64(END), word_hashes(seen)), np.append(END_CLASS, spelling.astype(np.int64)),
                      np.concatenate(parts), np.array([len(x) for x in parts]))

    for text in texts:
        words = split_words(text)
        own = np.zeros(len(words) + 1, np.int32)
        own[:-1] = np.fromiter(map(seen.__getitem__, words), np.int32, len(words))
        parts.append(own)
        size += len(text or b"") + 1
        if size >= TEXT_BYTES_AT_ONCE:
            yield finished()
            size, parts, seen = 0, [], defaultdict(count(1).__next__)
    if parts:
        yield finished()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, class, n`` over all texts, the class being that by spelling."""
    def count_words(batches):
        for t in read_tokens(text for batch in batches for text in batch.column("text").to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(t.hashes.view(np.int64)), pa.array(t.spelling.astype(np.int32)),
                                              pa.array(np.bincount(t.numbers, minlength=len(t.hashes)))], ["word", "class", "n"])

    parts = docs.select("text").mapInArrow(count_words, "word long, class int, n long")
    return parts.groupBy("word", "class").agg(F.sum("n").alias("n"))


# --- the network -------------------------------------------------------------

def new_weights(class_shares: np.ndarray, seed: int = 11) -> dict[str, np.ndarray]:
    """Random weights whose first prediction is each class's share of the words."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    return {"input": normal(CLASSES + 1, 3 * STATE), "gates": normal(STATE, 2 * STATE), "memory": normal(STATE, STATE),
            "output": normal(STATE, GROUP + CLASSES) * np.float32(0.1),
            "bias": np.log(np.append(class_shares.reshape(GROUP, GROUP).sum(axis=1), class_shares) + 1e-7).astype(np.float32)}


def gate_parts(w: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """What reading each class adds to both gates and to the fresh state, and the gates' weights, one block for each.

    All that belongs to the gates is halved, as the logistic function is a tanh of half its argument.
    """
    given = np.ascontiguousarray(w["input"].reshape(-1, 3, STATE).transpose(1, 0, 2))
    given[:2] *= 0.5
    return given, w["gates"].reshape(STATE, 2, STATE).transpose(1, 0, 2) * w["gates"].dtype.type(0.5)


def read_inputs(table: np.ndarray, last: np.ndarray) -> np.ndarray:
    given = np.empty((3, *last.shape, STATE), table.dtype)
    for part, own in zip(table, given):
        np.take(part, last, axis=0, out=own, mode="clip")
    return given


def step(given: np.ndarray, gates: np.ndarray, memory: np.ndarray, state: np.ndarray,
         parts: np.ndarray, recalled: np.ndarray, after: np.ndarray) -> None:
    """One gated recurrent step: fill ``parts`` (reset, update, fresh), what is ``recalled`` of the state, and the state ``after`` it."""
    both, fresh = parts[:2], parts[2]
    np.matmul(state, gates, out=both)
    both += given[:2]
    np.tanh(both, out=both)
    both *= 0.5
    both += 0.5
    np.multiply(parts[0], state, out=recalled)
    np.matmul(recalled, memory, out=fresh)
    fresh += given[2]
    np.tanh(fresh, out=fresh)
    np.subtract(fresh, state, out=after)
    after *= parts[1]
    after += state


@dataclass
class Choices:
    """Both softmaxes of some states, ordered by the true class, so that each group is a run of rows."""

    order: np.ndarray
    states: np.ndarray
    at: tuple[np.ndarray, np.ndarray]
    runs: list[tuple[slice, slice]]
    both: np.ndarray
    whole: np.ndarray
    logs: np.ndarray


def choices(w: dict[str, np.ndarray], states: np.ndarray, truth: np.ndarray) -> Choices:
    """Both softmaxes of each row before scaling, their sums, and the log probability of ``truth``.

    The first softmax is over the groups, the second over the classes of the true
    group; no other group's classes are computed.
    """
    truth = truth.astype(np.uint8)
    order = np.argsort(truth, kind="stable")
    states, truth = states.take(order, axis=0), truth[order]
    ends = np.searchsorted(truth, np.arange(0, CLASSES + 1, GROUP, np.uint8)).tolist()
    runs = [(slice(a, b), slice(GROUP * (g + 1), GROUP * (g + 2))) for g, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
    both = np.empty((2, len(truth), GROUP), states.dtype)
    np.matmul(states, w["output"][:, :GROUP], out=both[0])
    both[0] += w["bias"][:GROUP]
    for rows, columns in runs:
        np.matmul(states[rows], w["output"][:, columns], out=both[1, rows])
        both[1, rows] += w["bias"][columns]
    flat = np.arange(0, len(truth) * GROUP, GROUP)
    at = flat + truth // GROUP, flat + truth % GROUP
    logs = both[0].ravel()[at[0]] + both[1].ravel()[at[1]]
    # States lie between -1 and 1, so the exponentials can't overflow.
    np.exp(both, out=both)
    whole = both @ np.ones(GROUP, both.dtype)
    logs -= np.log(whole[0] * whole[1])
    return Choices(order, states, at, runs, both, whole, logs)


def window_gradients(w: dict[str, np.ndarray], state: np.ndarray, last: np.ndarray, truth: np.ndarray,
                     real: np.ndarray) -> tuple[float, dict[str, np.ndarray], np.ndarray]:
    """Mean loss over a window, its gradients, and the state after it.

    ``last`` and ``truth`` hold a row per step: the classes read and to be
    predicted.  ``real`` is 0 where a text has ended.
    """
    steps, kind = len(last), state.dtype
    table, gates = gate_parts(w)
    given = read_inputs(table, last)
    states, parts = np.empty((steps + 1, *state.shape), kind), np.empty((steps, 3, *state.shape), kind)
    recalled = np.empty((steps, *state.shape), kind)
    states[0] = state
    for t in range(steps):
        step(given[:, t], gates, w["memory"], states[t], parts[t], recalled[t], states[t + 1])

    weight = (real / max(1.0, real.sum())).ravel().astype(kind)
    c = choices(w, states[1:].reshape(-1, STATE), truth.ravel())
    weight = weight[c.order]
    loss = -float(c.logs @ weight)
    error = c.both
    error *= (weight / c.whole)[..., None]
    for part, at in zip(error, c.at):
        part.reshape(-1)[at] -= weight
    grads, ones = {k: np.zeros_like(v) for k, v in w.items()}, np.ones(len(weight), kind)
    grads["output"][:, :GROUP], grads["bias"][:GROUP] = c.states.T @ error[0], ones @ error[0]
    back_sorted = error[0] @ w["output"][:, :GROUP].T
    for rows, columns in c.runs:
        own = error[1, rows]
        grads["output"][:, columns], grads["bias"][columns] = c.states[rows].T @ own, ones[rows] @ own
        back_sorted[rows] += own @ w["output"][:, columns].T
    places = np.empty_like(c.order)
    places[c.order] = np.arange(len(places))
    back = back_sorted.take(places, axis=0).reshape(steps, *state.shape)

    # The inputs' places are taken by their gradients.
    carry, changes = np.zeros_like(state), given
    memory_back, gates_back = w["memory"].T.copy(), np.ascontiguousarray(2 * gates.transpose(0, 2, 1))
    through, kept, rest = np.empty_like(parts[0, :2]), np.empty_like(state), np.empty_like(state)
    for_gates = np.zeros_like(gates_back)
    for t in range(steps - 1, -1, -1):
        (reset, update, fresh), (d_reset, d_update, d_fresh) = parts[t], changes[:, t]
        carry += back[t]
        np.subtract(1, update, out=kept)
        np.subtract(fresh, states[t], out=d_update)
        np.multiply(carry, update, out=rest)
        d_update *= rest
        d_update *= kept
        np.multiply(fresh, fresh, out=d_fresh)
        np.subtract(1, d_fresh, out=d_fresh)
        d_fresh *= rest
        mixed = d_fresh @ memory_back
        np.subtract(1, reset, out=d_reset)
        d_reset *= recalled[t]
        d_reset *= mixed
        carry *= kept
        mixed *= reset
        carry += mixed
        np.matmul(changes[:2, t], gates_back, out=through)
        carry += through[0]
        carry += through[1]
        for_gates += np.matmul(states[t].T, changes[:2, t])
        grads["memory"] += recalled[t].T @ d_fresh
    grads["gates"] = for_gates.transpose(1, 0, 2).reshape(STATE, 2 * STATE)
    changes = changes.reshape(3, -1, STATE)
    # Sums over the places where each class was read, as products with a row of ones and zeros for each class of a group.
    order = np.argsort(last.ravel().astype(np.uint8), kind="stable")
    read = last.ravel()[order]
    chosen = np.zeros((len(read), GROUP), kind)
    chosen.reshape(-1)[np.arange(0, chosen.size, GROUP) + read % GROUP] = 1
    ends = np.searchsorted(read, np.arange(0, CLASSES + 2 * GROUP, GROUP)).tolist()
    changes, by_class = changes.take(order, axis=1), np.zeros((3, CLASSES + GROUP, STATE), kind)
    for g, (a, b) in enumerate(zip(ends, ends[1:])):
        if a < b:
            np.matmul(chosen[a:b].T, changes[:, a:b], out=by_class[:, g * GROUP:(g + 1) * GROUP])
    grads["input"] = by_class[:, :CLASSES + 1].transpose(1, 0, 2).reshape(-1, 3 * STATE)
    return loss, grads, states[-1]


def lanes(lengths: np.ndarray, count: int) -> list[list[int]]:
    """Deal texts to at most ``count`` lanes of nearly equal length, the longest lane first; a lane keeps their order."""
    heap = [(0, lane) for lane in range(min(count, len(lengths)))]
    dealt: list[list[int]] = [[] for _ in heap]
    for i in np.argsort(-lengths, kind="stable").tolist():
        size, lane = heap[0]
        dealt[lane].append(i)
        heapq.heapreplace(heap, (size + int(lengths[i]), lane))
    return [sorted(dealt[lane]) for _, lane in sorted(heap, reverse=True)]


class Trainer:
    """Adam on the classes of whole texts, window by window."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.rate, self.steps = rate, 0
        # One array holds all weights, and each of them is a view of its part.
        self.flat = np.concatenate([v.ravel() for v in weights.values()])
        cuts = np.cumsum([v.size for v in weights.values()])[:-1]
        self.weights = {k: part.reshape(v.shape) for (k, v), part in zip(weights.items(), np.split(self.flat, cuts))}
        self.mean, self.square = np.zeros_like(self.flat), np.zeros_like(self.flat)

    def learn(self, texts: Iterator[np.ndarray], at_once: int) -> int:
        """Read all texts to their ends, ``at_once`` side by side, and return the number of tokens.

        Texts follow each other in lanes of nearly equal length, so that long texts
        aren't left over at the end.  Where lanes have ended, steps shrink with the
        number of tokens, so that the last texts don't outweigh the others.
        """
        texts = [text for text in texts if len(text)]
        if not texts:
            return 0
        windows = np.array([-(-len(text) // WINDOW) for text in texts])
        dealt = lanes(windows, at_once)
        order = np.concatenate(dealt)
        # A row for each window: its classes, how many there are, and the class before it.
        starts = np.cumsum(windows[order]) - windows[order]
        rows = np.zeros((windows.sum(), WINDOW), np.uint8)
        sizes, before = np.full(len(rows), WINDOW), np.empty(len(rows), np.int64)
        for i, at in zip(order, starts):
            rows.reshape(-1)[at * WINDOW:at * WINDOW + len(texts[i])] = texts[i]
            sizes[at + windows[i] - 1] -= windows[i] * WINDOW - len(texts[i])
        before[1:] = rows[:-1, -1]
        before[starts] = CLASSES
        lengths = np.array([windows[lane].sum() for lane in dealt])
        places = np.cumsum(lengths) - lengths
        state, most = np.zeros((len(dealt), STATE), self.flat.dtype), 0
        for number in range(lengths[0]):
            now = places[:np.searchsorted(-lengths, -number)] + number
            state = state[:len(now)]
            state[before[now] == CLASSES] = 0
            truth = rows[now].T.astype(np.int64)
            real = (np.arange(WINDOW)[:, None] < sizes[now]).astype(self.flat.dtype)
            _, grads, state = window_gradients(self.weights, state, np.concatenate([before[now][None], truth[:-1]]), truth, real)
            size = int(sizes[now].sum())
            most = max(most, size)
            self.update(grads, self.rate * size / most)
        return int(sizes.sum())

    def update(self, grads: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        g = np.concatenate([grads[k].ravel() for k in self.weights])
        np.clip(g, -1, 1, out=g)
        self.mean += 0.1 * (g - self.mean)
        self.square += 0.01 * (g * g - self.square)
        self.flat -= rate * (self.mean / (1 - 0.9 ** self.steps)) / (np.sqrt(self.square / (1 - 0.99 ** self.steps)) + 1e-8)


def class_log_likelihoods(w: dict[str, np.ndarray], texts: list[np.ndarray]) -> np.ndarray:
    """Natural log probability of each text's classes; the state runs through the whole text."""
    out = np.zeros(len(texts))
    sizes = np.array([len(text) for text in texts])
    dealt = lanes(sizes, TEXTS_AT_ONCE)
    if not dealt:
        return out
    order = np.concatenate(dealt)
    flat, owner = np.concatenate([texts[i] for i in order]), np.repeat(order, sizes[order])
    last = np.append(np.uint8(CLASSES), flat[:-1])
    starts = np.cumsum(sizes[order]) - sizes[order]
    last[starts[sizes[order] > 0]] = CLASSES
    lengths = np.array([sizes[lane].sum() for lane in dealt])
    places = np.cumsum(lengths) - lengths
    table, gates = gate_parts(w)
    state = np.zeros((len(dealt), STATE), np.float32)
    for first in range(0, lengths[0], WINDOW):
        # Lanes that end within the window go on with its last class, which counts for nothing.
        active = np.searchsorted(-lengths, -first)
        steps = np.arange(first, min(first + WINDOW, lengths[0]))[:, None]
        now = places[:active] + np.minimum(steps, lengths[:active] - 1)
        read, real = last[now], steps < lengths[:active]
        given, fresh_start = read_inputs(table, read), read == CLASSES
        states = np.empty((len(steps) + 1, active, STATE), np.float32)
        parts, recalled = np.empty((3, active, STATE), np.float32), np.empty((active, STATE), np.float32)
        states[0] = state[:active]
        for t in range(len(steps)):
            before = states[t]
            if fresh_start[t].any():
                before = np.where(fresh_start[t][:, None], np.float32(0), before)
            step(given[:, t], gates, w["memory"], before, parts, recalled, states[t + 1])
        state = states[-1]
        c = choices(w, states[1:].reshape(-1, STATE), flat[now].ravel())
        out += np.bincount(owner[now].ravel()[c.order], c.logs * real.ravel()[c.order], len(texts))
    return out


def train_network(docs: DataFrame, classes: WordClasses, shares: np.ndarray, rounds: int = 2, rate: float = 0.01,
                  batch_size: int = 128) -> dict[str, np.ndarray]:
    """Average the weights that parallel trainers reach on whole texts, ``rounds`` times."""
    def read(batches):
        for batch in batches:
            for t in read_tokens(batch.column("text").to_pylist()):
                own = classes.of(t.hashes, t.spelling)[t.numbers]
                offsets = pa.array(np.append(0, np.cumsum(t.lengths)).astype(np.int32))
                rows = pa.Array.from_buffers(pa.binary(), len(t.lengths), [None, offsets.buffers()[1], pa.py_buffer(own)])
                yield pa.RecordBatch.from_arrays([rows], ["classes"])

    examples = stored(docs.select("text").mapInArrow(read, "classes binary"), "classes")
    total = examples.agg(F.sum(F.length("classes"))).first()[0] or 0
    trainers = -(-total // TOKENS_PER_TRAINER) or 1
    weights = new_weights(shares)
    dealt = examples.repartition(trainers, F.xxhash64("classes"), F.rand(3))
    for number in range(rounds):
        def train(batches, start=weights, rate=rate / (1 + 2 * number)):
            trainer = Trainer(start, rate)
            seen = trainer.learn((np.frombuffer(raw, np.uint8) for batch in batches for raw in batch.column("classes").to_pylist()), batch_size)
            if seen:
                flat = np.concatenate([v.ravel() for v in trainer.weights.values()]).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([flat.tobytes()], pa.binary())], ["seen", "weights"])

        # Stored first, so that the driver holds the weights of few trainers at a time.
        mean, seen = 0.0, 0
        for r in stored(dealt.mapInArrow(train, "seen long, weights binary"), "weights").toLocalIterator():
            seen += r["seen"]
            mean = mean + (np.frombuffer(r["weights"], np.float32) - mean) * (r["seen"] / seen)
        if not seen:
            return weights
        cuts = np.cumsum([v.size for v in weights.values()])[:-1]
        weights = {k: part.reshape(v.shape).astype(np.float32) for (k, v), part in zip(weights.items(), np.split(mean, cuts))}
    return weights


# --- scores ------------------------------------------------------------------

def least_shared_count(counts: DataFrame) -> int:
    """A count that at most ``SHARED_WORDS`` words reach, found from a histogram of the counts' logarithms."""
    step = F.floor(F.log2("n") * 8).cast("int")
    reached, least = 0, 1 << 62
    for r in counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("n")).orderBy(F.desc("step")).collect():
        reached += r["words"]
        if reached > SHARED_WORDS:
            break
        least = r["n"]
    return least


def score_documents(docs: DataFrame, learning: DataFrame) -> DataFrame:
    """Score every text of ``docs`` with a model of the texts of ``learning``.

    Returns ``row, n_tokens, n_known, train_tokens, base_score, score`` next to
    ``doc_id``: the tokens with the end token, those that ``learning`` has, its
    own number of tokens, the log10 probability under additive smoothing of
    single words, and that under the network.  Null texts are empty and have
    only the end token.
    """
    counts = stored(word_counts(learning), "word-counts")
    totals = counts.agg(F.sum("n"), F.count(F.lit(1)), F.sum((F.col("n") == 1).cast("long")),
                        F.sum((F.col("n") == 2).cast("long"))).first()
    n, v, once, twice = (int(x or 0) for x in totals)
    top = counts.where(F.col("n") >= least_shared_count(counts)).select("word", "n").toArrow()
    words, word_n = top["word"].to_numpy().astype(np.int64).view(np.uint64), top["n"].to_numpy().astype(np.float64)
    order = np.lexsort([words, -word_n])
    words, word_n = words[order], word_n[order]
    classes = WordClasses(np.sort(words[words != np.uint64(END)][:FREQUENT_CLASSES]))

    # Words and tokens of each class; frequent words leave the class of their spelling.
    sizes, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    own = {int(x): SPELLING_CLASSES + i for i, x in enumerate(classes.words.view(np.int64))}
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).collect():
        sizes[r["class"]] += r["n"]
        kinds[r["class"]] += r["kinds"]
    for r in counts.where(F.col("word").isin(list(own))).collect() if own else []:
        for to, sign in ((r["class"], -1), (own[r["word"]], 1)):
            sizes[to] += sign * r["n"]
            kinds[to] += sign
    # A class always has room for an unseen word, except those of a single known token.
    discount = min(0.9, max(0.1, once / (once + 2 * twice))) if once else 0.5
    single = np.arange(CLASSES) >= SPELLING_CLASSES
    unseen = np.where(single, 0.0, discount * kinds + 0.5)
    whole = np.where(single, np.maximum(sizes, 1), sizes + 0.5)
    discounts = np.where(single, 0.0, discount)
    weights = train_network(learning, classes, (sizes + 0.5) / (n + 0.5 * CLASSES))
    base_whole = n + 0.5 * (v + 1)

    order = np.argsort(words)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((words[order], word_n[order], classes, weights, discounts, np.log10(unseen + 1e-300), np.log10(whole)))

    def score(batches):
        known, known_n, classes, weights, discounts, log_unseen, log_whole = shared.value
        for batch in batches:
            parts = []
            for t in read_tokens(batch.column("text").to_pylist()):
                # All that a word adds is found once for all its tokens.
                own = classes.of(t.hashes, t.spelling)
                at = np.minimum(np.searchsorted(known, t.hashes), max(0, len(known) - 1))
                hit = known[at] == t.hashes if len(known) else np.zeros(len(at), bool)
                times = np.where(hit, known_n[at], 0.5) if len(known) else np.full(len(at), 0.5)
                base = np.where(hit, np.log10(times + 0.5), 0)
                inside = np.where(hit, np.log10(np.maximum(times - discounts[own], 1e-9)), 0) - log_whole[own]
                starts = np.cumsum(t.lengths) - t.lengths
                read, rare = own[t.numbers], t.numbers[~hit[t.numbers]]
                n_known = np.add.reduceat(hit[t.numbers].astype(np.int64), starts)
                network = class_log_likelihoods(weights, np.split(read, starts[1:])) / np.log(10)
                parts.append((t.lengths, n_known, np.add.reduceat(base[t.numbers], starts),
                              np.add.reduceat(inside[t.numbers], starts) + network, t.hashes[rare].view(np.int64), own[rare].astype(np.int32)))
            if not parts:
                continue
            n_tokens, n_known, base, own, *rare = map(np.concatenate, zip(*parts))
            offsets = pa.array(np.append(0, np.cumsum(n_tokens - n_known)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), *map(pa.array, (n_tokens, n_known, base, own)),
                 *[pa.ListArray.from_arrays(offsets, pa.array(x)) for x in rare]],
                ["row", "doc_id", "n_tokens", "n_known", "base", "own", "rare", "rare_class"])

    first = stored(docs.select("row", "doc_id", "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_known long, base double, own double, rare array<long>, rare_class array<int>"),
        "first-scores")
    rare = first.select("row", F.explode(F.arrays_zip("rare", "rare_class")).alias("r")).select(
        "row", F.col("r.rare").alias("word"), F.col("r.rare_class").alias("class"))
    count = F.coalesce("n", F.lit(0))
    room = F.element_at(F.array(*[F.lit(float(x)) for x in np.log10(unseen + 1e-300)]), F.col("class") + 1)
    less = F.element_at(F.array(*[F.lit(float(x)) for x in discounts]), F.col("class") + 1)
    found = (rare.join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum((count > 0).cast("long")).alias("more_known"), F.sum(F.log10(count + 0.5)).alias("more_base"),
        F.sum(F.when(count > 0, F.log10(count - less)).otherwise(room)).alias("more_own")))
    zero = F.lit(0.0)
    return first.join(found, "row", "left").select(
        "row", "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", zero) - F.col("n_tokens") * float(np.log10(base_whole))).alias("base_score"),
        (F.col("own") + F.coalesce("more_own", zero)).alias("score"))


def score_report(docs: DataFrame) -> DataFrame:
    """Learn from four fifths of the documents and score all; ``held_out`` marks those not learned from.

    One row per input row, also for repeated ids; documents without an id are
    learned from.
    """
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1, F.lit(False))
    docs = texts_as_bytes(docs).withColumn("held_out", held_out)
    scores = score_documents(docs.withColumn("row", F.monotonically_increasing_id()), docs.where(~F.col("held_out")))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
