"""SentencePiece encoding with N-best segmentations, and decoding.

A text is a lattice of vocabulary pieces, each with a score; bytes that no piece
covers are spelled with the vocabulary's byte pieces at a penalty.  A forward
Viterbi pass gives the best score of every prefix.  Those scores are exact
heuristics for an A* search that runs backwards from the end, so it visits only
segmentations in order of their score.

No piece continues over the start of a word, so a text's lattice is a chain of
the lattices of its segments (a word with the spaces before it).  Distinct
segments are encoded together, and once per task for most of them.  The Viterbi
pass also tells how much each segment's second-best path loses; the N best
segmentations of a text differ only in the N - 1 segments that lose least, so
only these are searched.

Scores are log probabilities of the pieces.  A vocabulary made by merging pairs
has only the ranks of its merges; ``fit_probabilities`` learns probabilities from
the documents instead, so that common words stay whole.
"""

from __future__ import annotations

import copy
import heapq
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from shoppulse.llm.common import mix
from shoppulse.sources.intermediate import discard, stored

SEGMENT = re.compile(rb"\n| *[^ \n]+| +")
MARK = "▁"
BYTE_PENALTY = 10.0
CACHED_SEGMENTS = 200_000
CHUNK_BYTES = 1 << 20
GROUP_BYTES = 1 << 15
COUNTED_SEGMENTS = 500_000
DECODED_ROWS = 256
FACTOR = 0x9E3779B97F4A7C15
RESULT = ("doc_id long, ids array<int>, score double, "
          "alternatives array<struct<score:double,edits:array<struct<at:int,n:int,ids:array<int>>>>>")


@dataclass
class Vocabulary:
    """Pieces as bytes by id (None for control symbols), with their scores."""

    pieces: list[bytes | None]
    scores: np.ndarray
    byte_ids: np.ndarray
    lengths: list[int] = field(init=False)
    ids: dict[bytes, int] = field(init=False)

    def __post_init__(self):
        spelled = set(self.byte_ids.tolist())
        self.ids = {p: i for i, p in enumerate(self.pieces) if p and i not in spelled}
        if any(re.search(rb"[^ ] |.\n|\n.", p, re.S) for p in self.ids):
            raise ValueError("pieces that continue into the next word are not supported")
        self.lengths = sorted({len(p) for p in self.ids})
        #: Bytes that are no piece of their own and may have to be spelled.
        self.spelled = np.array([bytes([i]) not in self.ids for i in range(256)])
        hashes = np.array([int(piece_hash(np.frombuffer(p, np.uint8))) for p in self.ids], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.hash_ids = hashes[order], np.array(list(self.ids.values()))[order]
        # Where the hashes that begin with each 20 bits start, and how many there are at most.
        bounds = np.searchsorted(self.hashes >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64))
        self.first, self.maybe, self.most = bounds[:-1].astype(np.int32), np.diff(bounds) > 0, int(np.diff(bounds).max())
        #: Whether a hash with these first 20 bits may belong to the beginning of a piece, or to a whole one.
        self.begins = np.zeros(1 << 20, bool)
        self.begins[prefix_hashes(list(self.ids)) >> np.uint64(44)] = True


def piece_hash(data: np.ndarray) -> np.ndarray:
    total = np.zeros(1, np.uint64)
    for byte in data:
        total = total * np.uint64(FACTOR) + np.uint64(byte + 1)
    return mix(total)[0]


def prefix_hashes(pieces: list[bytes]) -> np.ndarray:
    """``piece_hash`` of every distinct beginning of the pieces."""
    prefixes = {p[:i] for p in pieces for i in range(1, len(p) + 1)}
    sums = {b"": 0}
    for prefix in sorted(prefixes, key=len):
        sums[prefix] = (sums[prefix[:-1]] * FACTOR + prefix[-1] + 1) & 0xFFFFFFFFFFFFFFFF
    return mix(np.array([sums[x] for x in prefixes], np.uint64))


def load_vocabulary(path: str) -> Vocabulary:
    """Read pieces and scores of a SentencePiece model with byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    pieces: list[bytes | None] = []
    byte_ids = np.zeros(256, np.int64)
    scores = np.array([model.get_score(i) for i in range(size)], np.float64)
    for i in range(size):
        text = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(text[3:5], 16)
            byte_ids[value] = i
            pieces.append(bytes([value]))
        else:
            skipped = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
            pieces.append(None if skipped else text.replace(MARK, " ").encode())
    usual = scores[(scores > -1e8) & (scores < 0)]
    scores[byte_ids] = (usual.min() if len(usual) else 0.0) - BYTE_PENALTY
    return Vocabulary(pieces, scores, byte_ids)


def edges_into(vocabulary: Vocabulary, data: bytes) -> list[list[tuple[int, int]]]:
    """For each end position, the pieces that end there as (start, id)."""
    into: list[list[tuple[int, int]]] = [[] for _ in range(len(data) + 1)]
    for start in range(len(data)):
        if vocabulary.spelled[data[start]]:
            into[start + 1].append((start, int(vocabulary.byte_ids[data[start]])))
        for length in vocabulary.lengths:
            if start + length > len(data):
                break
            piece = vocabulary.ids.get(data[start:start + length])
            if piece is not None:
                into[start + length].append((start, piece))
    return into


def n_best(vocabulary: Vocabulary, data: bytes, n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` best segmentations of ``data`` with their scores, best first."""
    into, scores = edges_into(vocabulary, data), vocabulary.scores
    forward = [0.0]
    for edges in into[1:]:
        forward.append(max(forward[s] + scores[i] for s, i in edges))
    found, count = [], 0
    # Entries: minus the whole path's score, order of arrival, position, score behind it, pieces behind it.
    heap: list[tuple] = [(-forward[-1], 0, len(data), 0.0, None)]
    while heap and len(found) < n:
        negated, _, at, behind, path = heapq.heappop(heap)
        if at == 0:
            ids = []
            while path:
                ids.append(path[0])
                path = path[1]
            found.append((-float(negated), ids))
            continue
        for start, piece in into[at]:
            count += 1
            after = behind + scores[piece]
            heapq.heappush(heap, (-(forward[start] + after), count, start, after, (piece, path)))
    return found


def encode_segments(vocabulary: Vocabulary, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best paths of many segments at once: all ids, ids per segment, scores, and the second-best paths' losses.

    Segments of similar length go together, few enough to stay in the processor's cache.
    """
    sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    score, second, counts = np.zeros(len(segments)), np.full(len(segments), np.inf), np.zeros(len(segments), np.int64)
    order, start, steps = np.argsort(-sizes, kind="stable"), 0, []
    while start < len(order):
        group = order[start:start + max(1, GROUP_BYTES // int(sizes[order[start]]))]
        start += len(group)
        score[group], second[group], paths = _best_paths(vocabulary, [segments[i] for i in group], sizes[group])
        for behind, (rows, ids) in enumerate(paths):
            counts[group[rows]] += 1
            steps.append((group[rows], ids, behind))
    ends, flat = np.cumsum(counts), np.empty(counts.sum(), np.int32)
    for owners, ids, behind in steps:
        flat[ends[owners] - 1 - behind] = ids
    return flat, counts, score, second


def _best_paths(vocabulary: Vocabulary, segments: list[bytes], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Scores and losses of segments given longest first, and their pieces from the last to the first, as (segments, ids)."""
    width = int(sizes[0])
    longest = min(width, vocabulary.lengths[-1])
    # The first bytes of all segments, then the second ones, and so on.
    data = np.array(segments, f"S{width}").view(np.uint8).reshape(-1, width).T.ravel()
    left = (sizes - np.arange(width)[:, None]).ravel()
    # For each end, the pieces by their starts: the longest piece comes first.  -1 is no piece.
    piece = np.full((len(data), longest), -1, np.int32)
    scores = np.append(vocabulary.scores, -np.inf)
    at = np.flatnonzero(left > 0)
    spelled = at[vocabulary.spelled[data[at]]]
    piece[spelled, -1] = vocabulary.byte_ids[data[spelled]]
    total = np.zeros(len(at), np.uint64)
    for length in range(1, longest + 1):
        if length > 1:
            keep = np.flatnonzero(left[at] >= length)
            at, total = at[keep], total[keep]
        total = total * np.uint64(FACTOR) + (data[at + (length - 1) * len(segments)] + np.uint64(1))
        hashes = mix(total)
        head = (hashes >> np.uint64(44)).astype(np.int64)
        # Only places where a longer piece may still match are read on.
        alive = np.flatnonzero(vocabulary.begins[head])
        if not len(alive):
            break
        at, total, hashes, head = at[alive], total[alive], hashes[alive], head[alive]
        likely = np.flatnonzero(vocabulary.maybe[head])
        whole, first = hashes[likely], vocabulary.first[head[likely]]
        for place in (np.minimum(first + i, len(vocabulary.hashes) - 1) for i in range(vocabulary.most)):
            right = np.flatnonzero(vocabulary.hashes[place] == whole)
            piece[at[likely[right]] + (length - 1) * len(segments), longest - length] = vocabulary.hash_ids[place[right]]
    piece = piece.reshape(width, -1, longest)
    forward, loss = np.zeros((len(segments), width + 1)), np.empty((len(segments), width + 1))
    back = np.empty(loss.shape, np.int64)
    rows = np.arange(len(segments))
    for end, reached in enumerate(np.searchsorted(-sizes, -np.arange(1, width + 1), side="right"), 1):
        low, own = max(0, end - longest), rows[:reached]
        reach = forward[:reached, low:end] + scores[piece[end - 1, :reached, low - end:]]
        top = reach.argmax(axis=1)
        best = reach[own, top]
        reach[own, top] = -np.inf
        forward[:reached, end], back[:reached, end], loss[:reached, end] = best, low + top, best - reach.max(axis=1)
    score, second, now, paths = forward[rows, sizes], np.full(len(segments), np.inf), sizes.copy(), []
    while len(rows):
        here = now[rows]
        second[rows] = np.minimum(second[rows], loss[rows, here])
        now[rows] = back[rows, here]
        paths.append((rows, piece[here - 1, rows, longest - here + now[rows]]))
        rows = rows[now[rows] > 0]
    return score, second, paths


def segment_counts(docs: DataFrame) -> DataFrame:
    """``segment, n``: how often each segment occurs in all texts."""
    def table(counts):
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["segment", "n"])

    def count(batches):
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(SEGMENT.findall(b" " + text) if text else ())
                if len(counts) >= COUNTED_SEGMENTS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    parts = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "segment binary, n long")
    return parts.groupBy("segment").agg(F.sum("n").alias("n"))


def with_scores(vocabulary: Vocabulary, counts: np.ndarray) -> Vocabulary:
    """The vocabulary with smoothed log probabilities; spelled bytes stay worse than any piece."""
    scores = np.log((counts + 0.5) / (counts.sum() + 0.5 * len(counts)))
    scores[vocabulary.byte_ids] = scores.min() - BYTE_PENALTY
    vocabulary = copy.copy(vocabulary)
    vocabulary.scores = scores
    return vocabulary


def fit_probabilities(docs: DataFrame, vocabulary: Vocabulary, rounds: int = 2) -> Vocabulary:
    """Learn the pieces' log probabilities from all texts by expectation maximisation over best paths.

    At first all pieces are equally likely, so the shortest segmentations win.
    Each round segments every distinct segment once and counts its pieces as
    often as it occurs.  Only the counts, one per piece, reach the driver.
    """
    segments = stored(segment_counts(docs), "segments")
    size = len(vocabulary.pieces)
    vocabulary = with_scores(vocabulary, np.zeros(size))
    for _ in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

        def count(batches, shared=shared):
            total = np.zeros(size)
            for batch in batches:
                own, n = batch.column("segment").to_pylist(), batch.column("n").to_numpy()
                ends = np.cumsum([len(x) for x in own])
                bounds = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, CHUNK_BYTES)), len(own)))
                for start, stop in zip(bounds, bounds[1:]):
                    ids, counts, _, _ = encode_segments(shared.value, own[start:stop])
                    total += np.bincount(ids, np.repeat(n[start:stop], counts), size)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.int64))], ["piece", "n"])

        totals = np.zeros(size)
        for r in segments.mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).collect():
            totals[r["piece"]] = r["n"]
        vocabulary = with_scores(vocabulary, totals)
    discard(segments)
    return vocabulary


class Encoder:
    """Encodes texts with one vocabulary and remembers the segments it has seen."""

    def __init__(self, vocabulary: Vocabulary, n: int):
        self.vocabulary, self.n = vocabulary, n
        self.forget()

    def forget(self) -> None:
        # A segment that is looked up for the first time gets the next number.
        self.known: defaultdict[bytes, int] = defaultdict()
        self.known.default_factory = self.known.__len__
        self.ids, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)
        self.scores, self.losses, self.others = np.empty(0), np.empty(0), {}

    def learn(self, parts: list[list[bytes]]) -> list[np.ndarray]:
        """The numbers of each text's segments, after encoding those that are new."""
        codes = [np.fromiter(map(self.known.__getitem__, own), np.int64, len(own)) for own in parts]
        before = len(self.counts)
        if before and len(self.known) > max(before, CACHED_SEGMENTS):
            self.forget()
            return self.learn(parts)
        new = list(islice(self.known, before, None))
        if new:
            ids, counts, scores, losses = encode_segments(self.vocabulary, new)
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
            self.scores, self.losses = np.concatenate([self.scores, scores]), np.concatenate([self.losses, losses])
            self.offsets = np.cumsum(self.counts) - self.counts
        return codes

    def alternatives(self, segments: list[bytes], codes: np.ndarray, positions: np.ndarray, score: float) -> list[dict]:
        """The second to n-th best segmentations of a text, as edits of the best one."""
        losses = self.losses[codes]
        chosen = np.sort(np.argsort(losses, kind="stable")[:self.n - 1])
        best: list[tuple[float, tuple]] = [(0.0, ())]
        for i in chosen:
            if not np.isfinite(losses[i]):
                continue
            own = self.others.get(segments[i])
            if own is None:
                own = self.others[segments[i]] = n_best(self.vocabulary, segments[i], self.n)
            sums = [(lost + own[0][0] - s, edits + (((int(i), k),) if k else ())) for lost, edits in best for k, (s, _) in enumerate(own)]
            best = heapq.nsmallest(self.n, sums)
        return [{"score": score - lost, "edits": [
            {"at": int(positions[i]), "n": int(self.counts[codes[i]]), "ids": self.others[segments[i]][k][1]} for i, k in edits]}
            for lost, edits in best[1:]]

    def encode(self, texts: list[bytes | None]) -> list[tuple[np.ndarray, float, list[dict]]]:
        parts = [SEGMENT.findall(b" " + x) if x else [] for x in texts]
        out = []
        for own, codes in zip(parts, self.learn(parts)):
            counts = self.counts[codes]
            positions = np.cumsum(counts) - counts
            ids = self.ids[np.repeat(self.offsets[codes] - positions, counts) + np.arange(counts.sum())] if own else self.ids[:0]
            score = float(self.scores[codes].sum())
            out.append((ids, score, self.alternatives(own, codes, positions, score) if own and self.n > 1 else []))
        return out


def encode_pieces(docs: DataFrame, vocabulary: Vocabulary, n: int = 3) -> DataFrame:
    """Encode whole texts into piece ids, with their ``n`` best segmentations.

    Returns ``doc_id, ids, score, alternatives``, one row per input row.  ``ids``
    is the best segmentation.  An alternative is given by its score and its edits:
    from position ``at`` of ``ids``, ``n`` pieces are replaced by ``ids``.  Null
    and empty texts have no pieces, score 0 and no alternatives.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        encoder = Encoder(shared.value, n)
        edits = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(pa.struct(
            [("at", pa.int32()), ("n", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            start = size = 0
            for stop, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), 1):
                size += length
                if size >= CHUNK_BYTES or stop == len(texts):
                    done = encoder.encode(texts.slice(start, stop - start).to_pylist())
                    offsets = np.concatenate([[0], np.cumsum([len(x[0]) for x in done])]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [ids.slice(start, stop - start),
                         pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([x[0] for x in done]))),
                         pa.array([x[1] for x in done], pa.float64()), pa.array([x[2] for x in done], edits)],
                        ["doc_id", "ids", "score", "alternatives"])
                    start, size = stop, 0

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(encode, RESULT)


def decode_pieces(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, in place of any column of that name.

    Null ids decode to an empty text; control symbols and ids outside the
    vocabulary decode to nothing.
    """
    rows = rows.drop("decoded")
    shared = rows.sparkSession.sparkContext.broadcast([p or b"" for p in vocabulary.pieces])

    def decode(batches):
        pieces = np.array([*shared.value, b""], object)
        for batch in (whole.slice(i, DECODED_ROWS) for whole in batches for i in range(0, whole.num_rows, DECODED_ROWS)):
            texts = []
            for row in batch.column("ids"):
                ids = row.values.to_numpy(zero_copy_only=False) if row.is_valid else np.empty(0, np.int64)
                ids = np.where((ids >= 0) & (ids < len(pieces) - 1), np.nan_to_num(ids, nan=-1), -1).astype(np.int64)
                texts.append(b"".join(pieces[ids].tolist())[1:])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    done = rows.mapInArrow(decode, StructType([*rows.schema, StructField("decoded", BinaryType())]))
    return done.withColumn("decoded", F.col("decoded").cast("string"))
