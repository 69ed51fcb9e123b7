"""Language identification by a string kernel on shared byte n-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heplens.llm.text import TextChunk, id_and_text, ship_package, text_chunks

# At most so many documents of each language train the classifier, and so
# many of them are its landmarks.
TRAINING_ROWS = 500
LANDMARKS = 32
SHARES = 20

# Texts whose n-grams are handled at once; each takes about 40 KB, however short it is.
CHUNK = {"max_bytes": 1 << 19, "max_rows": 512}

GRAM_LENGTHS = (1, 2, 3, 4)
GRAM_BITS = 13
UNKNOWN = "und"

# Letters in lower case; everything else that is ASCII counts as a space.
FOLDED = np.full(256, 0x20, np.uint32)
FOLDED[0x61:0x7B] = np.arange(0x61, 0x7B)
FOLDED[0x41:0x5B] = np.arange(0x61, 0x7B)
FOLDED[0x80:] = np.arange(0x80, 0x100)


def gram_presence(buf: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which n-grams of one to four bytes each document holds, as 0/1 rows of 2^GRAM_BITS hashed grams."""
    docs = len(bounds) - 1
    present = np.zeros(docs << GRAM_BITS, np.uint8)
    row = np.repeat(np.arange(docs, dtype=np.int64) << GRAM_BITS, np.diff(bounds))
    last = np.repeat(bounds[1:], np.diff(bounds))
    codes = FOLDED[buf]
    grams = codes
    for n in GRAM_LENGTHS:
        if n > 1:
            grams = (grams[:-1] << np.uint32(8)) | codes[n - 1:]
        inside = np.arange(n, n + len(grams)) <= last[:len(grams)]
        hashed = ((grams + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)
        present[(row[:len(grams)] + hashed)[inside]] = 1
    return present.reshape(docs, 1 << GRAM_BITS)


@dataclass
class KernelClassifier:
    """One-versus-rest kernel ridge regression on similarities to landmark documents.

    The kernel of two documents is the number of n-grams they share over the
    geometric mean of their numbers of n-grams.
    """

    languages: list[str]
    landmarks: np.ndarray  # grams x landmarks, each column scaled to length 1
    weights: np.ndarray  # landmarks x languages

    def similarities(self, present: np.ndarray) -> np.ndarray:
        rows = present.astype(np.float32)
        return rows @ self.landmarks / np.sqrt(np.maximum(rows.sum(1), 1))[:, None]

    def scores(self, present: np.ndarray) -> np.ndarray:
        return self.similarities(present) @ self.weights


def fit_classifier(present: np.ndarray, languages: np.ndarray, landmarks: int = LANDMARKS,
                   ridge: float = 1e-4) -> KernelClassifier:
    """Solve the ridge regression in the span of the first ``landmarks`` documents of each language."""
    names = sorted(set(languages))
    chosen = [i for name in names for i in np.flatnonzero(languages == name)[:landmarks]]
    base = present[chosen].astype(np.float32)
    base /= np.sqrt(np.maximum(base.sum(1), 1))[:, None]
    model = KernelClassifier(names, np.ascontiguousarray(base.T), np.zeros((len(chosen), len(names)), np.float32))
    if names:
        targets = np.where(languages[:, None] == np.array(names), 1.0, -1.0)
        to_landmarks = model.similarities(present).astype(float)
        among = (base @ base.T).astype(float)
        system = to_landmarks.T @ to_landmarks + ridge * len(present) * (among + 1e-3 * np.eye(len(chosen)))
        model.weights = np.linalg.solve(system, to_landmarks.T @ targets).astype(np.float32)
    return model


def _presence_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, **CHUNK):
        bits = np.packbits(gram_presence(chunk.buf, chunk.bounds), axis=1)
        yield pa.RecordBatch.from_arrays([chunk.table["lang"].combine_chunks(), chunk.table["id"].combine_chunks(),
                                          pa.array([r.tobytes() for r in bits], pa.binary())], ["lang", "id", "grams"])


def fit_language(docs: DataFrame, max_rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text",
                 lang_col: str = "lang") -> KernelClassifier:
    """Learn the languages of ``docs`` from at most ``max_rows`` whole texts of each, chosen by a hash of their id.

    Null texts and null languages are left out.
    """
    rows = id_and_text(docs, id_col, text_col).columns
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias(rows[0]), F.col(lang_col).cast("string").alias("lang"))
    # Each language's share is drawn from SHARES hash buckets, so no task ranks a whole language.
    order = Window.partitionBy("lang", F.pmod(F.xxhash64("id"), F.lit(SHARES))).orderBy(F.xxhash64("id", F.lit(1)), "id")
    chosen = known.withColumn("_n", F.row_number().over(order)).where(
        F.col("_n") <= max(1, max_rows // SHARES)).select("id", "lang")
    texts = id_and_text(docs, id_col, text_col).where("text is not null").join(F.broadcast(chosen), "id")
    found = texts.select("lang", "id", "text").mapInArrow(_presence_task, "lang string, id bigint, grams binary")
    found = found.toPandas().sort_values(["lang", "id"], ignore_index=True)
    size = 1 << GRAM_BITS
    present = np.unpackbits(np.frombuffer(b"".join(found["grams"]), np.uint8)).reshape(-1, size)
    return fit_classifier(present, found["lang"].to_numpy(str))


def _has_letter(chunk: TextChunk) -> np.ndarray:
    """Whether each document has a letter of any script."""
    seen = np.concatenate([[0], np.cumsum((FOLDED[chunk.buf] != 0x20) & (chunk.buf < 0x80))])
    found = seen[chunk.bounds[1:]] > seen[chunk.bounds[:-1]]
    for i in np.flatnonzero(~found):
        text = chunk.buf[chunk.bounds[i]:chunk.bounds[i + 1]].tobytes().decode("utf-8", "replace")
        found[i] = any(map(str.isalpha, text))
    return found


def _predict(classifier: KernelClassifier, chunk: TextChunk) -> tuple[pa.Array, pa.Array]:
    """Language and score of each document."""
    names = np.array([*classifier.languages, UNKNOWN])
    best = np.full(len(chunk.bounds) - 1, len(names) - 1)
    score = np.zeros(len(best))
    if len(names) > 1:
        values = classifier.scores(gram_presence(chunk.buf, chunk.bounds))
        letters = _has_letter(chunk)
        best = np.where(letters, values.argmax(1), best)
        score = np.where(letters, np.clip((values.max(1) + 1) / 2, 0, 1), 0.0)
    return pa.array(names[best].tolist(), pa.string()), pa.array(score.astype(float))


def language_of(text: Column, model: KernelClassifier) -> Column:
    """The language of a text column as an expression, for filters that need no join; see ``identify_language``."""
    ship_package(SparkSession.active())
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def predict(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [_predict(sent.value, chunk)[0] for chunk in text_chunks([batch], **CHUNK)]
        return pa.concat_arrays([*found, pa.array([], pa.string())])

    # Without this, a filter on the language would run the function once more for the column.
    return predict.asNondeterministic()(text.cast("binary"))


def identify_language(docs: DataFrame, model: KernelClassifier, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text: (doc_id, lang_pred, score).

    ``score`` is 1 for a text that answers fully to its language, about 0.5
    where no language is likelier than the rest.  Null texts and texts without
    a letter are ``und`` with score 0, as is all when nothing was learned.
    Repeated rows each get a row; an empty table gives an empty result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches):
        for chunk in text_chunks(batches, **CHUNK):
            yield pa.RecordBatch.from_arrays([chunk.table["id"].combine_chunks(), *_predict(sent.value, chunk)],
                                             ["doc_id", "lang_pred", "score"])

    return id_and_text(docs, id_col, text_col).mapInArrow(task, "doc_id bigint, lang_pred string, score double")
