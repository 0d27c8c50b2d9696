"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed character n-grams. The SVM
for two related languages is trained on that pair only, so it learns just the features that distinguish them.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.labels import recode
from tallyhouse.llm.batches import map_batches
from tallyhouse.llm.rows import text_or_empty
from tallyhouse.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 200
MAX_CLASSIFIERS = 4096

# ISO 639-1 codes of widely written languages, by family or branch.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "mg", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS, _LONGEST_GRAM = 14, 4
_N_FEATURES = 1 << _FEATURE_BITS
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
_EXCERPT_CHARS = (12, 40, 160)
_PENALTY, _MAX_EPOCHS, _TOLERANCE = 10.0, 30, 0.05
# Sigmoid slope for converting a margin to a confidence: 0.5 at the decision boundary and 0.98 at the SVM's margin.
_CONFIDENCE_SLOPE = 4.0


def _extract_features(text: str) -> np.ndarray:
    """Return the square roots of hashed character n-gram relative frequencies, a unit vector for any text length."""
    codepoints = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_separator = (codepoints < ord("a")) | (
        (codepoints > ord("z")) & (codepoints < 0x80)
    )
    keep_mask = np.append(True, ~(is_separator[1:] & is_separator[:-1]))
    codepoints = np.where(is_separator, np.uint32(ord(" ")), codepoints)[keep_mask]
    counts = np.zeros(_N_FEATURES, np.int64)
    ngram_hashes = np.zeros(len(codepoints) + 1, np.uint32)
    for offset in range(_LONGEST_GRAM):
        ngram_hashes = (ngram_hashes[:-1] + codepoints[offset:]) * _GOLDEN_RATIO_32
        counts += np.bincount(
            ngram_hashes >> (32 - _FEATURE_BITS), minlength=_N_FEATURES
        )
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


def _fit_svm(texts: Sequence[str], labels: Sequence[int]) -> np.ndarray:
    """Fit the weights of a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    The training set is augmented with a short excerpt of each text, so the margin also holds for short texts.
    """
    rng = np.random.default_rng(0)
    examples = []
    for text, label in zip(texts, labels):
        start = rng.integers(len(text))
        for example in (text, text[start : start + rng.choice(_EXCERPT_CHARS)]):
            features = _extract_features(example)
            indices = np.flatnonzero(features).astype(np.uint16)
            examples.append((indices, label * features[indices]))
    weights = np.zeros(_N_FEATURES, np.float32)
    duals = [0.0] * len(examples)
    ridge = 0.5 / _PENALTY
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            step = max(
                -duals[i],
                (1 - float(weights[indices] @ values) - ridge * duals[i]) / (1 + ridge),
            )
            if step:
                duals[i] += step
                weights[indices] += step * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights


class OneVsOneClassifier(NamedTuple):
    """A one-vs-one classifier whose classes (`rivals`) are tuples of languages.

    `weights` has one row per class pair. A non-negative margin is a vote for the first class of the pair.
    """

    rivals: list[tuple[str, ...]]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[int, float]:
        """Return the index of the class with the most votes and a confidence derived from its minimum margin.

        Ties are broken by the highest minimum margin.
        """
        votes = [0] * len(self.rivals)
        min_margins = [np.inf] * len(self.rivals)
        for (i, j), margin in zip(
            combinations(range(len(votes)), 2), (self.weights @ features).tolist()
        ):
            votes[i if margin >= 0 else j] += 1
            min_margins[i], min_margins[j] = min(min_margins[i], margin), min(
                min_margins[j], -margin
            )
        best_idx = max(
            range(len(votes)), key=lambda idx: (votes[idx], min_margins[idx])
        )
        return best_idx, 0.5 + 0.5 * float(
            np.tanh(0.5 * _CONFIDENCE_SLOPE * min_margins[best_idx])
        )


class LanguageModel(NamedTuple):
    """A language family classifier, plus one language classifier per family."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]

    def predict(self, text: str) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features = _extract_features(text)
        family_idx, family_confidence = self.families.decide(features)
        language_idx, language_confidence = self.languages[family_idx].decide(features)
        return (
            self.families.rivals[family_idx][language_idx],
            family_confidence * language_confidence,
        )


def _sample_per_language(
    labelled: DataFrame, counts: Mapping[str, int], per_language: int
) -> DataFrame:
    """Sample up to `per_language` distinct texts per language, with their `rank`. Shuffles about twice that many."""
    fraction = recode(
        "lang", {lang: 2.0 * per_language / count for lang, count in counts.items()}
    )
    uniform_hash = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / (1 << 52)
    is_sampled = (uniform_hash < fraction) & F.col("text").rlike(r"\p{L}")
    sampled = labelled.filter(is_sampled).select("lang", "text").distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text")))
    return sampled.withColumn("rank", rank).filter(F.col("rank") <= per_language)


def _fit_pairwise_svms(
    sample: DataFrame,
    class_pairs: Sequence[tuple[tuple[str, ...], tuple[str, ...]]],
    samples_per_class: int,
) -> np.ndarray:
    """Train one SVM per class pair in parallel. `samples_per_class` is split evenly among a class's languages."""
    quotas = [
        (pair_idx, lang, label, -(-samples_per_class // len(class_langs)))
        for pair_idx, pair in enumerate(class_pairs)
        for class_langs, label in zip(pair, (1, -1))
        for lang in class_langs
    ]
    quotas = sample.sparkSession.createDataFrame(
        pa.table(list(zip(*quotas)), ["duel", "lang", "sign", "quota"])
    )

    def fit_pair(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("rank", "ascending"), ("lang", "ascending")])
        weights = _fit_svm(examples["text"].to_pylist(), examples["sign"].to_pylist())
        return pa.table({"duel": examples["duel"][:1], "weights": [weights.tobytes()]})

    examples = sample.join(F.broadcast(quotas), "lang").filter(
        F.col("rank") <= F.col("quota")
    )
    weights = np.zeros((len(class_pairs), _N_FEATURES), np.float32)
    for pair_idx, raw_weights in (
        examples.groupBy("duel")
        .applyInArrow(fit_pair, "duel long, weights binary")
        .collect()
    ):
        weights[pair_idx] = np.frombuffer(raw_weights, np.float32)
    return weights


def train_language_model(
    docs: DataFrame,
    per_language: int = 600,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on at most `per_language` full texts for each `lang` in `docs` (`doc_id`, `text`, `lang`).

    Rows with no label or no letters are skipped, and texts are deduplicated. Labels missing from `families` are
    grouped into one additional family. If there are no usable rows, the model always predicts `und`. Raises
    ValueError for more than MAX_LANGUAGES labels or more than MAX_CLASSIFIERS pairwise SVMs (64 KiB each).
    """
    labelled = docs.filter(F.isnotnull("lang")).select("doc_id", "text", "lang")
    counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} different values.")
    sample = (
        materialize(
            _sample_per_language(labelled, counts, per_language), "language-sample"
        )
        if counts
        else labelled
    )
    family_by_lang = {
        lang: family for family, members in families.items() for lang in members
    }
    family_langs: dict[str | None, tuple[str, ...]] = {}
    for (lang,) in sorted(sample.select("lang").distinct().collect()):
        family_langs[family_by_lang.get(lang)] = (
            *family_langs.get(family_by_lang.get(lang), ()),
            lang,
        )
    class_groups = [
        list(family_langs.values()),
        *([(lang,) for lang in family] for family in family_langs.values()),
    ]
    pair_groups = [list(combinations(classes, 2)) for classes in class_groups]
    all_pairs = [pair for pairs in pair_groups for pair in pairs]
    if len(all_pairs) > MAX_CLASSIFIERS:
        raise ValueError("A family has too many languages; divide it in `families`.")
    weights = (
        _fit_pairwise_svms(sample, all_pairs, per_language)
        if all_pairs
        else np.zeros((0, _N_FEATURES), np.float32)
    )
    family_clf, *lang_clfs = map(
        OneVsOneClassifier,
        class_groups,
        np.split(weights, np.cumsum([len(pairs) for pairs in pair_groups])[:-1]),
    )
    return LanguageModel(family_clf, lang_clfs)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its confidence `score` (0 to 1), predicted from the full `text` only.

    Text that is null or has no letters gets `und` with score 0. Ties go to the first label in code point order.
    Rows are scored independently without a shuffle, so duplicate rows and empty input pass through. Existing
    `lang_pred` and `score` columns are overwritten.
    """
    prediction = map_batches(
        docs.sparkSession,
        text_or_empty(),
        "struct<lang_pred: string, score: double>",
        lambda: lambda texts: list(map(model.predict, texts.to_pylist())),
    )
    scored = docs.drop("lang_pred", "score").withColumn("lang_pred", prediction)
    return scored.withColumns(
        {"lang_pred": F.col("lang_pred.lang_pred"), "score": F.col("lang_pred.score")}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows predicted as a known language with at least `min_score`, leaving columns unchanged."""
    scored = identify_languages(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("row.*")
