"""Language identification in two levels: the language family, then the language.

Texts become counts of hashed letter trigrams. Linear support vector machines,
one for every two families and one for every two languages of a family, vote
for the class. They are trained on at most ``SAMPLE_PER_LANGUAGE`` labelled
documents of each language (expected number), chosen by a hash of the id.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.tables import map_texts
from turnstile.sources.parquet import read_table

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 600
FEATURES = 2048

# Texts whose features are held at once.
_ROWS = 256

# Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
_FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}

# ASCII letters and all bytes of other characters count as letters of a trigram.
_LETTER = np.zeros(256, dtype=np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def trigram_features(text: str) -> np.ndarray:
    """Unit-length vector of square-rooted counts of letter trigrams, in lower case."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)
    letters = _LETTER[data]
    codes = (letters[:-2] << np.uint32(16)) | (letters[1:-1] << np.uint32(8)) | letters[2:]
    codes = codes[letters[1:-1] > 0]
    buckets = (codes * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    counts = np.sqrt(np.bincount(buckets, minlength=FEATURES).astype(np.float32))
    return counts / max(float(np.linalg.norm(counts)), 1e-9)


def train_svm(features: np.ndarray, positive: np.ndarray, steps: int = 2000, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine, the bias last (Pegasos, averaged over the second half)."""
    rng = np.random.default_rng(0)
    rows = np.hstack([features, np.ones((len(features), 1), np.float32)])
    signs = np.where(positive, 1.0, -1.0).astype(np.float32)
    sides = [np.flatnonzero(positive), np.flatnonzero(~positive)]
    weights, average = np.zeros(rows.shape[1], np.float32), np.zeros(rows.shape[1], np.float32)
    for step in range(1, steps + 1):
        picked = np.concatenate([rng.choice(side, 32) for side in sides])
        x, y = rows[picked], signs[picked]
        wrong = y * (x @ weights) < 1
        rate = 1 / (penalty * (step + 1000))
        weights = (1 - rate * penalty) * weights + rate * (y[wrong] @ x[wrong]) / len(picked)
        if step > steps // 2:
            average += weights / (steps - steps // 2)
    return average


@dataclass(frozen=True)
class Voters:
    """A machine for every two of ``classes``; a positive margin is a vote for the first."""

    classes: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def train(cls, features: np.ndarray, labels: np.ndarray) -> Voters:
        classes = tuple(sorted(set(labels.tolist())))
        machines = [np.zeros((0, FEATURES + 1), np.float32)]
        for a, b in combinations(classes, 2):
            own = (labels == a) | (labels == b)
            machines.append(train_svm(features[own], labels[own] == a)[None, :])
        return cls(classes, np.concatenate(machines))

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class with the most votes per row, and the least chance among its wins.

        Equal votes are decided by the sum of the margins.
        """
        margins = features @ self.weights[:, :-1].T + self.weights[:, -1]
        votes = np.zeros((len(features), len(self.classes)))
        chance = np.ones((len(features), len(self.classes)))
        for k, pair in enumerate(combinations(range(len(self.classes)), 2)):
            for place, margin in zip(pair, (margins[:, k], -margins[:, k]), strict=True):
                sure = 1 / (1 + np.exp(-np.clip(2 * margin, -30, 30)))
                votes[:, place] += (margin > 0) + 1e-3 * np.tanh(margin)
                chance[:, place] = np.minimum(chance[:, place], sure)
        best = votes.argmax(axis=1)
        return best, chance[np.arange(len(best)), best]


@dataclass(frozen=True)
class LanguageModel:
    families: Voters
    languages: dict[str, Voters]

    @classmethod
    def train(cls, features: np.ndarray, labels: np.ndarray) -> LanguageModel:
        family = np.array([_FAMILY_OF.get(language, language) for language in labels.tolist()])
        return cls(Voters.train(features, family),
                   {f: Voters.train(features[family == f], labels[family == f]) for f in set(family.tolist())})

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; texts without a letter are undetermined, with score 0."""
        found, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        rows = [k for k, text in enumerate(texts) if text and any(map(str.isalpha, text))]
        if not rows or not self.families.classes:
            return found, scores
        features = np.stack([trigram_features(texts[k]) for k in rows])
        families, chances = self.families.predict(features)
        for index in set(families.tolist()):
            own = np.flatnonzero(families == index)
            voters = self.languages[self.families.classes[index]]
            best, chance = voters.predict(features[own])
            for place, language, score in zip(own.tolist(), best.tolist(), chance * chances[own], strict=True):
                found[rows[place]], scores[rows[place]] = voters.classes[language], float(score)
        return found, scores


def is_held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on the documents that are not held out and have a language and a text.

    All of them are counted; the machines see about ``per_language`` of each
    language. Without any such document every prediction is undetermined.
    """
    labelled = docs.filter(~is_held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel(Voters((), np.zeros((0, FEATURES + 1), np.float32)), {})
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30) < share[F.col("lang")])

    def featurise(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [trigram_features(text.as_py()).tobytes() for text in batch.column(1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "features"])

    rows = map_texts(chosen, ["lang", "text"], "lang string, features binary", featurise).toPandas()
    rows = rows.sort_values(["lang", "features"])
    return LanguageModel.train(
        np.frombuffer(b"".join(rows["features"]), np.float32).reshape(-1, FEATURES), rows["lang"].to_numpy(dtype=str))


def predicted_language(model: LanguageModel, text: str = "text") -> Column:
    """Struct of lang_pred and score for a text column."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [model.predict(texts.iloc[at:at + _ROWS].tolist()) for at in range(0, len(texts), _ROWS)]
        return pd.DataFrame({"lang_pred": [x for languages, _ in found for x in languages],
                             "score": [x for _, scores in found for x in scores]})

    return predict(text)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred and score, from the whole text alone.

    NULL texts and texts without a letter are ``und`` with score 0.
    """
    return docs.select("doc_id", predicted_language(model).alias("found")).select("doc_id", "found.*")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document of ``base``, with whether the model could have learnt from it."""
    docs = read_table(spark, base, "documents")
    return (identify(docs, learn(docs))
            .select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score"))
