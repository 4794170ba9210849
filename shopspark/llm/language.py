"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
CHARACTERS_AT_ONCE = 1 << 20
EVIDENCE = 50.0
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    log_shares: np.ndarray  # one row per bucket, one column per language


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all character n-grams of a lower-cased text, in parts of bounded size."""
    for start in range(0, len(text), CHARACTERS_AT_ONCE):
        part = text[start:start + CHARACTERS_AT_ONCE + max(ORDERS) - 1].lower()
        codes = np.frombuffer(part.encode("utf-32-le"), np.uint32)
        mixed = np.zeros(len(codes), np.uint32)
        for order in range(1, max(ORDERS) + 1):
            if len(codes) < order:
                break
            mixed = (mixed[:len(codes) - order + 1] ^ codes[order - 1:]) * np.uint32(0x9E3779B1)
            if order in ORDERS:
                yield mixed >> np.uint32(16)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
            counts = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for buckets in gram_buckets(text.as_py()):
                counts += np.bincount(buckets, minlength=BUCKETS)
    for lang, counts in totals.items():
        found = np.flatnonzero(counts)
        yield pa.record_batch({"lang": pa.array([lang] * len(found)), "bucket": found, "grams": counts[found]})


def learn_languages(labelled: DataFrame, per_language: int = 5000) -> LanguageModel:
    """Fit on about ``per_language`` texts of each language, picked by a hash of the text.

    A text that many rows (text, lang) repeat counts once. Rows without text or lang are left out. The counts that reach the driver are
    bounded by the number of languages times 65,536 buckets.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang", F.xxhash64("text").alias("key"))
    sizes = {r.lang: r["count"] for r in labelled.select("lang", "key").distinct().groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    picked = (labelled.where(F.pmod("key", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
              .groupBy("lang", "key").agg(F.first("text").alias("text")))
    counts = (picked.mapInArrow(count_grams, "lang string, bucket long, grams long")
              .groupBy("lang", "bucket").agg(F.sum("grams").alias("grams")).toArrow())
    languages = sorted(sizes)
    table = np.full((BUCKETS, len(languages)), 0.5)
    column = np.array([languages.index(x) for x in counts.column("lang").to_pylist()], np.int64)
    table[counts.column("bucket").to_numpy(), column] += counts.column("grams").to_numpy()
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def scorer(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares = np.ascontiguousarray(model.log_shares.T)
        for batch in batches:
            names, scores = [], []
            for value in batch.column("text"):
                text = value.as_py()
                if not model.languages or not has_letter(text):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                total, grams = np.zeros(len(shares)), 0
                for buckets in gram_buckets(text):
                    seen = np.bincount(buckets, minlength=BUCKETS) if len(buckets) > BUCKETS else None
                    total += [row @ seen if seen is not None else row[buckets].sum(dtype=np.float64) for row in shares]
                    grams += len(buckets)
                # Neighbouring n-grams overlap, so a long text counts as so many independent ones.
                total *= min(1.0, EVIDENCE / grams)
                odds = np.exp(total - total.max())
                names.append(model.languages[int(odds.argmax())])
                scores.append(float(odds.max() / odds.sum()))
            yield (batch.append_column("lang_pred", pa.array(names, pa.string()))
                   .append_column("score", pa.array(scores, pa.float64())))
    return run


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with lang_pred and score, read from the column text alone.

    score is the model's probability for its answer. Texts that are null or
    have no letter are ``und`` with score 0, as is everything when the model
    has learned no language. Columns named lang_pred and score are replaced.
    """
    documents = documents.drop("lang_pred", "score")
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in documents.schema)
    return documents.mapInArrow(scorer(model), f"{schema}lang_pred string, score double")


def held_out(doc_id):
    """A fixed third of the documents, for measuring accuracy: never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_stored_documents(spark: SparkSession, location: str) -> DataFrame:
    """Predicted language of all stored documents, learned from the two thirds not held out."""
    documents = spark.read.parquet(f"{location}/documents.parquet")
    model = learn_languages(documents.where(~held_out(F.col("doc_id"))))
    return (identify_languages(documents.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))
