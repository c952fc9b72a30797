"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-versus-one linear SVMs on the hashed byte trigrams of the full text.
Second-stage classifiers train on a single family, so they learn to distinguish related languages.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from stockpot.functions.columns import with_pushdown_barrier, lookup
from stockpot.llm.columns import (
    random_fraction,
    row_key,
    text_bytes,
    text_or_empty,
    unique_column_name,
)
from stockpot.llm.svm import OneVersusOne, SparseRow
from stockpot.runtime.execution import collect_at_most

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 6000
# Limits the model shipped to tasks to about 1,500 SVMs, or 100 MB.
MAX_LANGUAGES = 200
BUCKET_BITS = 14

# ISO 639-1 codes by language family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "mg", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_WIDTH = 1 << BUCKET_BITS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_BLOCK_ROWS = 64
_LETTER = r"\p{L}"
# Lowercase ASCII letters and map all other ASCII characters to spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()


def trigram_features(text: bytes) -> np.ndarray:
    """Return the square roots of the hashed trigrams' relative frequencies (unit L2 norm)."""
    codes = np.frombuffer(
        b"  %b " % text.translate(_BYTE_NORMALIZATION_TABLE), np.uint8
    ).astype(np.uint32)
    trigrams = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    counts = np.bincount(
        trigrams * _GOLDEN_RATIO >> (32 - BUCKET_BITS), minlength=_WIDTH
    )
    return np.sqrt(counts.astype(np.float32) / len(trigrams))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier plus one language classifier per family."""

    family: OneVersusOne
    within: Mapping[str, OneVersusOne]

    def _decide(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        features = np.array([trigram_features(text) for text in texts], np.float64)
        families, scores = self.family.decide(features)
        languages = np.empty(len(features), object)
        for family in set(families):
            in_family = families == family
            languages[in_family], probabilities = self.within[family].decide(
                features[in_family]
            )
            scores[in_family] *= probabilities
        return languages, scores

    def prediction(self) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` for the ``text`` column."""

        @arrow_udf("lang_pred string, score double")
        def predict(texts: pa.Array) -> pa.Array:
            languages = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            valid_indices = pc.indices_nonzero(
                pc.match_substring_regex(texts, _LETTER)
            ).to_numpy()
            for start in range(
                0, len(valid_indices) if self.within else 0, _BLOCK_ROWS
            ):
                indices = valid_indices[start : start + _BLOCK_ROWS]
                block = texts.take(indices).cast(pa.binary()).to_pylist()
                languages[indices], scores[indices] = self._decide(block)
            columns = [pa.array(languages, pa.string()), pa.array(scores)]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        return predict(text_or_empty())


def _balanced_quota(counts: Iterable[int], row_budget: int) -> float:
    """Return the per-language cap that fills ``row_budget``; languages below it keep all rows."""
    sorted_counts = sorted(counts)
    for i, count in enumerate(sorted_counts):
        if count * (len(sorted_counts) - i) > row_budget:
            return row_budget / (len(sorted_counts) - i)
        row_budget -= count
    return float("inf")


def _collect_training_sample(
    documents: DataFrame, max_rows: int, seed: int
) -> pa.Table:
    """Collect sparse features for a language-balanced sample of at most ``max_rows`` texts."""

    @arrow_udf("positions array<int>, values array<float>")
    def sparse_features(texts: pa.Array) -> pa.Array:
        positions, values = [], []
        for text in texts:
            features = trigram_features(text.as_py())
            positions.append(np.flatnonzero(features).astype(np.int32))
            values.append(features[positions[-1]])
        columns = [pa.array(positions, pa.list_(pa.int32())), pa.array(values)]
        return pa.StructArray.from_arrays(columns, ["positions", "values"])

    labelled = documents.filter(col("lang").isNotNull())
    counts = dict(
        collect_at_most(labelled.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    sample_key = random_fraction(seed, row_key()) * lookup(
        col("lang"), counts, "bigint"
    )
    return (
        labelled.filter(col("text").rlike(_LETTER))
        .select("lang", sample_key.alias("lot"), text_bytes().alias("text"))
        .filter(col("lot") < _balanced_quota(counts.values(), max_rows))
        .select("lang", "lot", sparse_features("text").alias("features"))
        .select("lang", "lot", "features.*")
        .orderBy("lot", "lang")
        .limit(max_rows)
        .toArrow()
    )


def _infer_families(
    rows: Sequence[SparseRow], languages: Sequence[str], unlisted: set[str]
) -> dict[str, str]:
    """Greedily cluster n languages by cosine similarity into families of size <= ceil(sqrt(n))."""
    profiles = {language: np.zeros(_WIDTH) for language in sorted(unlisted)}
    for row, language in zip(rows, languages):
        if language in profiles:
            profiles[language][row.positions] += row.values
    centroids = {
        language: profile / np.linalg.norm(profile)
        for language, profile in profiles.items()
    }
    clusters = {language: {language} for language in centroids}
    for left, right in sorted(
        combinations(centroids, 2), key=lambda p: -centroids[p[0]] @ centroids[p[1]]
    ):
        merged = clusters[left] | clusters[right]
        if len(merged) <= math.ceil(math.sqrt(len(centroids))):
            clusters |= dict.fromkeys(merged, merged)
    return {language: f"like {min(members)}" for language, members in clusters.items()}


def fit_language_identifier(
    documents: DataFrame,
    families: Mapping[str, Iterable[str]] = FAMILIES,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a language identifier on texts that have a ``lang`` label and at least one letter.

    Training uses a sample of at most ``max_training_rows`` full texts, independent of
    partitioning. Languages missing from ``families`` are clustered by trigram similarity.
    """
    sample = _collect_training_sample(documents, max_training_rows, seed)
    languages = sample["lang"].to_pylist()
    rows = [
        SparseRow(positions.values.to_numpy(), values.values.to_numpy())
        for positions, values in zip(sample["positions"], sample["values"])
    ]
    family_by_lang = {
        code: family for family, codes in families.items() for code in codes
    }
    family_by_lang |= _infer_families(
        rows, languages, set(languages) - family_by_lang.keys()
    )
    row_families = [family_by_lang[language] for language in languages]
    classifiers_by_family = {}
    for family in set(row_families):
        indices = [i for i, name in enumerate(row_families) if name == family]
        classifiers_by_family[family] = OneVersusOne.fit(
            [rows[i] for i in indices], [languages[i] for i in indices], _WIDTH
        )
    return LanguageIdentifier(
        OneVersusOne.fit(rows, row_families, _WIDTH), classifiers_by_family
    )


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1], computed from ``text`` alone without a shuffle.

    The score is the calibrated P(family) * P(language | family). Texts with no letters get 'und'
    and a score of 0, as do all texts if the training set was empty.
    """
    pred_col = unique_column_name(documents, "prediction")
    predicted = documents.withColumn(pred_col, identifier.prediction())
    fields = {name: col(pred_col)[name] for name in ("lang_pred", "score")}
    return predicted.withColumns(fields).drop(pred_col)


def filter_identified(
    documents: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language is identified with at least ``min_score``, unchanged."""
    pred_col = unique_column_name(documents, "prediction")
    is_identified = (col(pred_col).lang_pred != UNDETERMINED) & (
        col(pred_col).score >= min_score
    )
    predicted = documents.withColumn(
        pred_col, with_pushdown_barrier(identifier.prediction())
    )
    return predicted.filter(is_identified).drop(pred_col)
