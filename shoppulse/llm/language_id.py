"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed 3- and 4-byte subwords; a
linear softmax turns the average into language probabilities.  Both layers are
trained together by stochastic gradient descent on at most ``per_language``
labelled texts of each language (in expectation), which the driver holds.  For
prediction the two layers are multiplied out, so that scoring is a table lookup
per subword, over whole texts in tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

BUCKET_BITS = 16
CHUNK_BYTES = 1 << 20
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``table``: each subword bucket's share in the languages' scores."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0


def subword_buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the 3-byte and the 4-byte subwords that start at each byte but the last three."""
    x = data.astype(np.uint32)
    three = x[:-3] | (x[1:-2] << np.uint32(8)) | (x[2:-1] << np.uint32(16))
    four = three | (x[3:] << np.uint32(24))
    shift = np.uint32(32 - BUCKET_BITS)
    return ((three * np.uint32(2654435761)) >> shift,
            ((four * np.uint32(2246822519)) >> shift) + np.uint32(1 << BUCKET_BITS))


def prepared(text: str) -> bytes:
    return b"  " + " ".join(text.lower().split()).encode("utf-8", "replace") + b"  "


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def logits(model: LanguageModel, text: str) -> np.ndarray:
    """Average score per language; long texts are summed in overlapping chunks."""
    data = np.frombuffer(prepared(text), np.uint8)
    total = np.zeros(len(model.languages))
    for i in range(0, len(data) - 3, CHUNK_BYTES):
        for buckets in subword_buckets(data[i:i + CHUNK_BYTES + 3]):
            total += model.table[buckets].sum(axis=0, dtype=np.float64)
    return total / (2 * (len(data) - 3)) + model.bias


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], langs: list[str], dim: int = 16, epochs: int = 4, rate: float = 2.0,
        reject_share: float = 0.001, seed: int = 7) -> LanguageModel:
    """Train on four fifths of the texts; calibrate scores and the least accepted score on the rest.

    ``reject_share`` is the share of rightly named calibration texts that may
    fall below the least accepted score.
    """
    languages = sorted(set(langs))
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (2 << BUCKET_BITS, dim))
    output = rng.normal(0, 0.1, (dim, len(languages)))
    bias = np.zeros(len(languages))
    bags = []
    for text in texts:
        buckets, counts = np.unique(np.concatenate(subword_buckets(np.frombuffer(prepared(text), np.uint8))),
                                    return_counts=True)
        bags.append((buckets, counts / counts.sum()))
    truth = np.array([languages.index(x) for x in langs])
    order = rng.permutation(len(texts))
    held = order[: len(texts) // 5]
    learn = order[len(held):]
    steps, done = epochs * len(learn), 0
    for _ in range(epochs):
        for i in rng.permutation(learn):
            buckets, share = bags[i]
            hidden = share @ embeddings[buckets]
            error = softmax(hidden @ output + bias)
            error[truth[i]] -= 1
            step = rate * (1 - done / steps)
            back = output @ error
            output -= step * np.outer(hidden, error)
            bias -= 0.01 * step * error
            # Divided by the squares, so that a text moves its average equally far whatever its length.
            embeddings[buckets] -= 0.1 * step * np.outer(share / (share @ share), back)
            done += 1
    model = LanguageModel(languages, (embeddings @ output).astype(np.float32), bias)
    check = held if len(held) else learn
    raw = np.array([share @ model.table[buckets] for buckets, share in (bags[i] for i in check)]) + bias
    rows = np.arange(len(check))
    model.sharpness = float(min(np.geomspace(0.25, 8, 21), key=lambda s: -np.log(
        np.clip(softmax(s * raw)[rows, truth[check]], 1e-9, 1)).mean()))
    scores = softmax(model.sharpness * raw)
    right = scores.argmax(axis=1) == truth[check]
    if right.any():
        model.least_score = float(min(0.5, np.quantile(scores.max(axis=1)[right], reject_share)))
    return model


def train(labelled: DataFrame, per_language: int = 1000) -> LanguageModel | None:
    """Fit on a sample of ``doc_id, text, lang`` rows, or None if no labelled text has letters.

    A language with more than ``per_language`` rows is thinned out by a hash of
    their ids, so the sample's size does not grow with the table.
    """
    labelled = labelled.where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    rows = sorted((r["text"], r["lang"]) for r in chosen.select("text", "lang").toLocalIterator()
                  if has_letter(r["text"]))
    return fit([x for x, _ in rows], [x for _, x in rows]) if rows else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to whole documents.

    A null text, one without letters, or any text when there is no model is
    ``und`` with score 0 and not accepted.  Other columns of the same names are
    replaced.
    """
    docs = docs.drop("lang_pred", "score", "accepted")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("accepted", BooleanType())])

    def predict(batches):
        known = shared.value
        for batch in batches:
            names, scores, accepted = [], [], []
            for text in batch.column("text").to_pylist():
                if known is None or not has_letter(text):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    accepted.append(False)
                    continue
                p = softmax(known.sharpness * logits(known, text))
                best = int(p.argmax())
                names.append(known.languages[best])
                scores.append(float(p[best]))
                accepted.append(bool(p[best] >= known.least_score))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                                             names=[*batch.schema.names, "lang_pred", "score", "accepted"])

    return docs.mapInArrow(predict, schema)


def language_report(docs: DataFrame) -> DataFrame:
    """Train on three quarters of the documents and name the language of every one."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang",
                       F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2,
                                  F.lit(False)).alias("held_out"))
    model = train(docs.where(~F.col("held_out")))
    return identify(docs.drop("lang"), model).drop("text")
