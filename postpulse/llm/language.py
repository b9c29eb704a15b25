"""Language identification with error-correcting output codes over hashed letter n-grams."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.shipping import ship_code

DIMENSIONS = 1 << 12
SAMPLE_PER_LANGUAGE = 400
SAMPLE_TEXTS = 8_000
AMBIGUOUS_BELOW = 0.6
#: A text is rejected when its best language lies within a tenth of the way from chance to certainty.
REJECT_WITHIN = 0.1
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letter_grams(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed three-byte sequences of the lower-cased letters; None without letters."""
    letters = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, letters)):  # numerals such as \u00bd and \u2460 are neither digits nor letters
        return None
    a = np.frombuffer(f" {letters} ".encode(errors="replace"), np.uint8).astype(np.uint32)
    grams = ((a[:-2] * np.uint32(0x9E3779B1)) ^ (a[1:-1] * np.uint32(0x85EBCA77)) ^ (a[2:] * np.uint32(0xC2B2AE3D))) >> np.uint32(20)
    counts = np.sqrt(np.bincount(grams % DIMENSIONS, minlength=DIMENSIONS))
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 per language; of many random draws, the one whose closest rows differ most."""
    if languages == 1:
        return np.ones((1, 1))
    bits, rng, best, apart = 11 + 4 * int(np.ceil(np.log2(languages))), np.random.default_rng(seed), None, -1
    for _ in range(300):
        code = rng.choice([-1.0, 1.0], (languages, bits))
        code[0, np.abs(code.sum(axis=0)) == languages] *= -1  # every bit must part the languages
        distance = (bits - code @ code.T) / 2 + bits * np.eye(languages)
        if distance.min() > apart:
            best, apart = code, distance.min()
    return best


class CodeModel:
    """Binary classifiers, one per codeword bit, and the codewords they spell."""

    def __init__(self, languages: list[str], vectors: np.ndarray, labels: np.ndarray, steps: int = 300) -> None:
        self.languages, self.code = languages, codewords(len(languages))
        target = self.code[labels].astype(np.float32)
        balance = 1 / np.bincount(labels, minlength=len(languages))[labels]
        balance = (balance / balance.sum())[:, None].astype(np.float32)
        self.weights, speed = np.zeros((vectors.shape[1] + 1, target.shape[1]), np.float32), np.float32(0)
        for _ in range(steps):  # logistic regression by gradient descent with momentum; the last row holds the constants
            off = -balance * target / (1 + np.exp(target * (vectors @ self.weights[:-1] + self.weights[-1])))
            speed = np.float32(0.9) * speed - np.float32(4) * (np.vstack([vectors.T @ off, off.sum(axis=0)]) + np.float32(1e-5) * self.weights)
            self.weights = self.weights + speed
        right = (balance * (np.sign(vectors @ self.weights[:-1] + self.weights[-1]) == target)).sum(axis=0)
        self.trust = np.maximum(right - 0.5, 0.01)
        self.trust /= self.trust.sum()

    def predict(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest codeword by weighted loss, and its share among all codewords."""
        said = vectors @ self.weights[:-1] + self.weights[-1]
        loss = np.stack([np.logaddexp(0, -said * word) @ self.trust for word in self.code], axis=1)
        near = np.exp(4 * (loss.min(axis=1, keepdims=True) - loss))
        return loss.argmin(axis=1), 1 / near.sum(axis=1)


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(lang, v.tobytes()) for lang, v in zip(batch.column(0).to_pylist(), map(letter_grams, batch.column(1).to_pylist()), strict=True) if v is not None]
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.binary())], names=["lang", "vector"])


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, in_all: int = SAMPLE_TEXTS) -> CodeModel | None:
    """Fit on at most ``per_language`` texts of each language and ``in_all`` texts, from (doc_id, text, lang).

    The sample is chosen by a hash of the id, so it does not depend on row order.  Hashes
    narrow each language down to a few times its share before any are sorted, and texts are fetched for the
    chosen ids alone.  Rows without a language or without letters teach nothing; with none left there is no model.
    """
    ship_code(labelled.sparkSession)
    rows = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("hash", F.xxhash64("doc_id"))
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if not sizes:
        return None
    share = max(min(per_language, in_all // len(sizes)), 1)
    # Four times the share is expected below this hash, so that too few are never left.
    below = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(4 * share / max(n, 1), 1.0) * (2**64 - 2**12)) - 2**63)))
    rows = rows.filter(F.col("hash") <= below[F.col("lang")])
    order = Window.partitionBy("lang").orderBy("hash")
    last = {r["lang"]: r["last"] for r in rows.select("lang", "hash").distinct().withColumn("n", F.row_number().over(order)).filter(F.col("n") <= share)
            .groupBy("lang").agg(F.max("hash").alias("last")).collect()}
    chosen = rows.filter(F.col("hash") <= F.create_map(*(F.lit(x) for pair in last.items() for x in pair))[F.col("lang")])
    texts = chosen.groupBy("lang", "hash").agg(F.min("text").alias("text")).select("lang", "text")
    sample = texts.mapInArrow(_vectors, "lang string, vector binary").toArrow()
    languages = sorted(set(sample["lang"].to_pylist()))
    vectors = np.empty((len(sample), DIMENSIONS), np.float32)
    for i, vector in enumerate(sample["vector"]):
        vectors[i] = np.frombuffer(vector.as_buffer(), np.float32)
    return CodeModel(languages, vectors, np.array([languages.index(x) for x in sample["lang"].to_pylist()]))


def _predictor(model: CodeModel | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    chance = 1 / len(model.languages) if model else 0.0
    least = chance + REJECT_WITHIN * (1 - chance)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2)
            langs, scores, rejected = ["und"] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
            for start in range(0, len(texts), 256):
                found = [(i, v) for i, t in enumerate(texts[start:start + 256], start) if (v := letter_grams(t.as_py())) is not None]
                rejected[[i for i, _ in found]] = False
                if found and model:
                    best, share = model.predict(np.stack([v for _, v in found]))
                    for (i, _), b, s in zip(found, best, share, strict=True):
                        langs[i], scores[i], rejected[i] = model.languages[b], s, s < least
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(langs), pa.array(scores), pa.array(rejected)],
                                             names=["doc_id", "held_out", "lang_pred", "score", "rejected"])
    return predict


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that is never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every whole text from (doc_id, text, lang).

    Training uses the labelled rows outside the held-out quarter.  Returns (doc_id,
    held_out, lang_pred, score, rejected, ambiguous): the score is the nearest codeword's share.
    A row is ambiguous when that falls below 0.6, and rejected when it is hardly better than
    chance.  Null texts and texts without letters are rejected and give ``und`` with score 0; so
    do all texts, though not rejected, where no row can be learned from.  A null id is never held out.
    """
    ship_code(docs.sparkSession)
    apart = F.coalesce(held_out(), F.lit(False))
    model = train(docs.filter(~apart))
    schema = T.StructType([docs.schema["doc_id"], T.StructField("held_out", T.BooleanType()), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])
    return (docs.select("doc_id", apart.alias("held_out"), "text").mapInArrow(_predictor(model), schema)
            .withColumn("ambiguous", (F.col("lang_pred") != "und") & (F.col("score") < AMBIGUOUS_BELOW)))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(spark.read.parquet(f"{base}/documents.parquet"))
