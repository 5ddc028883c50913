"""Quality classifier: logistic regression over hashed word n-grams.

The model is trained with follow-the-regularised-leader (FTRL-proximal) updates and scored as
a sparse dot product. Features are words, word pairs, and pairs and triples of word shapes (case,
digits and punctuation kept, letters levelled); a word that repeats the one before it counts
as one common feature, so stuttering text is recognised whatever it repeats. Values are
frequencies within the text, so scores don't depend on its length.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from vesselrisk.llm.words import WordCodes, word_hash

BUCKET_BITS = 20
#: Labelled texts that a model is fitted on at most, on average; they are picked by a hash of the key.
MAX_TRAINING_TEXTS = 10_000
EPOCHS = 4
ALPHA, BETA, L1, L2 = 2.0, 1.0, 1e-4, 1e-4
SCALE = 16.0

_LEVEL = bytes(97 if chr(b).islower() or b >= 128 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b
               for b in range(256))
_RUN = re.compile(rb"(.)\1+", re.DOTALL)


def _word_and_shape(word: bytes) -> int:
    """Hash of a word in the low half, hash of its shape in the high half."""
    shape = _RUN.sub(rb"\1\1", word.translate(_LEVEL))
    return (word_hash(shape) & 0xFFFFFFFF) << 32 | word_hash(word) & 0xFFFFFFFF


_CODES = WordCodes(_word_and_shape)


def _buckets(text: bytes) -> np.ndarray:
    """Feature buckets of a text, one entry per occurrence; empty without words."""
    code = _CODES.codes(text.split())
    word, shape = code & np.uint64(0xFFFFFFFF), code >> np.uint64(32)
    one, two, three = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
    pairs = word[:-1] * one + word[1:] * two
    pairs[word[:-1] == word[1:]] = three
    shapes = shape[:-1] * two + shape[1:] * three
    triples = shapes[:-1] * one + shape[2:] * two
    return (np.concatenate([word * one, pairs, shapes, triples]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@F.arrow_udf(BinaryType())
def _training_row(texts: pa.Array) -> pa.Array:
    """Distinct buckets and their values, packed for the fitting task."""
    rows = []
    for text in texts.to_pylist():
        found, counts = np.unique(_buckets(text or b""), return_counts=True)
        row = np.empty(len(found), [("bucket", "<u4"), ("value", "<f4")])
        row["bucket"], row["value"] = found, SCALE * counts / max(1, counts.sum())
        rows.append(row.tobytes())
    return pa.array(rows, pa.binary())


def _ftrl(rows: list[np.ndarray], labels: list[int]) -> np.ndarray:
    """Weights by bucket; the last one is the intercept."""
    z, n = np.zeros(2**BUCKET_BITS + 1), np.zeros(2**BUCKET_BITS + 1)

    def weights(at):
        zi = z[at]
        return np.where(np.abs(zi) <= L1, 0.0, (np.sign(zi) * L1 - zi) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for row, label in zip(rows, labels):
            at = np.append(row["bucket"].astype(np.int64), 2**BUCKET_BITS)
            x = np.append(row["value"], 1.0)
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return weights(slice(None)).astype("<f4")


def _fit(table: pa.Table) -> pa.Table:
    table = table.sort_by([("turn", "ascending"), ("label", "ascending")])
    rows = [np.frombuffer(r, [("bucket", "<u4"), ("value", "<f4")]) for r in table["row"].to_pylist()]
    return pa.table({"weights": pa.array([_ftrl(rows, table["label"].to_pylist()).tobytes()], pa.binary())})


def fit_quality(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text",
                label: str = "quality", max_texts: int = MAX_TRAINING_TEXTS) -> np.ndarray:
    """Weights fitted on the labelled texts, or on about `max_texts` of them if there are more.

    Labels that are null or name no document are left out; of repeated labels the highest
    counts. Without any label every weight is zero, and every text scores 0.5.
    """
    turn = F.xxhash64(F.lit(7), F.col("k"))
    known = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("label")).dropna()
    share = min(1.0, max_texts / max(1, known.count()))
    sample = (known.where(F.pmod(turn, F.lit(1_000_000)) < int(share * 1_000_000))
              .groupBy("k").agg(F.max("label").alias("label")))
    packed = (docs.select(F.col(key).alias("k"), F.col(text).cast("binary").alias("t"))
              .join(F.broadcast(sample), "k")  # bounded by max_texts
              .select(turn.alias("turn"), "label", _training_row("t").alias("row")))
    fitted = packed.groupBy().applyInArrow(_fit, "weights binary").collect()
    return np.frombuffer(fitted[0][0], "<f4") if fitted else np.zeros(2**BUCKET_BITS + 1, "<f4")


def quality_score(docs: DataFrame, weights: np.ndarray, text: str = "text") -> Column:
    """Probability that a text of `docs` is of good quality; null and empty texts score the intercept alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        w = shared.value
        sums = []
        for t in texts.to_pylist():
            found = w[_buckets(t or b"")]
            sums.append(w[-1] + (SCALE * found.mean(dtype=np.float64) if len(found) else 0.0))
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, np.float64), -35, 35))), pa.float64())

    return score(docs[text].cast("binary"))
