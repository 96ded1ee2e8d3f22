"""Two-stage language identification: predict the family, then the language within it.

Texts are represented as hashed character n-gram counts. One-vs-rest linear SVMs select the family,
and one-vs-one SVMs vote on the language within it. Each pairwise classifier is trained on only its
two languages, so its weights focus on the features that distinguish closely related languages.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.batches import build_list_array
from marketstar.llm.columns import collect_bounded, sanitize_text

UNDETERMINED = "und"
# ISO 639-1 codes by family. An unlisted label is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "austronesian": ("id", "jv", "ms", "tl"),
}

_FEATURE_BITS = 15
_MAX_NGRAM_LENGTH = 4
_SLICE_CHARS = 1 << 18
_EXCERPT_CHARS = 32
_EPOCHS = 8
_SVM_COST = 4.0
_SPACE = ord(" ")

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageFamily:
    """One-vs-one classifiers for related languages; `weights` has a column per pair, in order."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def vote(self, features: Features) -> tuple[str, float]:
        """Return the language with the most pairwise votes, and its minimum margin."""
        count = len(self.languages)
        margins = np.zeros((count, count))
        margins[np.triu_indices(count, 1)] = features[1] @ self.weights[features[0]]
        margins -= margins.T
        winner = max(
            range(count), key=lambda i: ((margins[i] > 0).sum(), margins[i].sum())
        )
        return self.languages[winner], np.delete(margins[winner], winner).min(
            initial=np.inf
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted two-stage language classifier; `weights` has one column per family."""

    letters: np.ndarray
    families: tuple[LanguageFamily, ...]
    weights: np.ndarray

    def predict(self, text: str) -> tuple[str, float]:
        if not self.families or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        features = _extract_features(text, self.letters)
        scores = features[1] @ self.weights[features[0]]
        best = int(scores.argmax())
        family_margin = (
            scores[best] - np.delete(scores, best).max(initial=-np.inf)
        ) / 2
        language, margin = self.families[best].vote(features)
        return language, float(np.tanh(2 * max(min(family_margin, margin), 0)))


def fit_language_model(
    labelled_df: DataFrame,
    sample_rows: int = 3000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    seed: int = 0,
) -> LanguageModel:
    """Fit on at most `sample_rows` documents, sampled by id hash and balanced across `lang` values.

    Rows with a null `lang` or no letters are ignored. If no rows remain, the model has no
    languages. Any number of languages is supported, provided `sample_rows` allows one row for each.
    Other columns are not read.
    """
    valid_df = labelled_df.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts_df = valid_df.groupBy("lang").count()
    lang_counts = dict(
        collect_bounded(counts_df, sample_rows, "languages; raise sample_rows")
    )
    family_by_lang = {code: name for name, codes in families.items() for code in codes}
    langs_by_family: dict[str, list[str]] = {}
    for language in sorted(lang_counts):
        langs_by_family.setdefault(
            family_by_lang.get(language, f"only {language}"), []
        ).append(language)

    letters = _build_letter_table()
    groups = list(langs_by_family.values())
    class_pairs = [(set(group), lang_counts.keys() - group) for group in groups]
    class_pairs += [({a}, {b}) for group in groups for a, b in combinations(group, 2)]
    sample_df = _sample_training_features(
        valid_df, lang_counts, letters, sample_rows, seed
    )
    svm_weights = iter(_fit_svms(sample_df, class_pairs, seed) if class_pairs else ())

    def next_weights(count: int) -> np.ndarray:
        weights = np.array(list(islice(svm_weights, count)), np.float32)
        return weights.reshape(count, 1 << _FEATURE_BITS).T.copy()

    family_weights = next_weights(len(groups))
    ovo_models = [
        LanguageFamily(tuple(group), next_weights(math.comb(len(group), 2)))
        for group in groups
    ]
    return LanguageModel(letters, tuple(ovo_models), family_weights)


def predict_language(model: LanguageModel, text: str = "text") -> Column:
    """Return a struct column of `lang_pred` and `score`, computed from the full text alone.

    The score reflects the smallest decision margin: 0 on the boundary, approaching 1 far from it.
    Ties go to the language that sorts first. Null or empty texts and texts with no letters get
    `und` with score 0, as do all texts if the model has no languages. Long texts are processed in
    slices.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [model.predict(text.as_py()) for text in texts]
        return pa.array(
            predictions,
            pa.struct([("lang_pred", pa.string()), ("score", pa.float64())]),
        )

    return predict(sanitize_text(text))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.05
) -> DataFrame:
    """Return the rows, unchanged, whose language prediction scores at least `min_score`.

    Null texts and texts with no letters are always dropped. If the model has no languages, all
    other rows are kept. Ids are not read, and duplicate rows are kept or dropped together.
    """
    if not model.families:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    prediction = predict_language(model)
    return documents.where(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )


def _build_letter_table() -> np.ndarray:
    """Map the Basic Multilingual Plane's letters and marks to lowercase, and the rest to a space."""
    code_points = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE
        for char in map(chr, range(1 << 16))
    )
    return np.fromiter(code_points, np.uint32)


def _extract_features(text: str, letters: np.ndarray) -> Features:
    """Return the square roots of the hashed n-gram frequencies as a sparse unit vector."""
    counts = np.zeros(1 << _FEATURE_BITS, np.int64)
    for start in range(0, len(text), _SLICE_CHARS):
        codes = np.frombuffer(
            f" {text[start : start + _SLICE_CHARS]} ".encode("utf-32-le"), "<u4"
        )
        codes = np.where(codes < len(letters), letters.take(codes, mode="clip"), codes)
        codes = codes[np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))]
        hashes = np.zeros(len(codes) + 1, np.uint32)
        buckets = []
        for offset in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + codes[offset:]) * np.uint32(0x9E3779B1)
            buckets.append(hashes >> np.uint32(32 - _FEATURE_BITS))
        counts += np.bincount(np.concatenate(buckets), minlength=len(counts))
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices]
    return indices.astype(np.int32), np.sqrt(
        nonzero_counts / nonzero_counts.sum()
    ).astype(np.float32)


def _sample_training_features(
    usable: DataFrame,
    lang_counts: Mapping[str, int],
    letters: np.ndarray,
    most: int,
    seed: int,
) -> DataFrame:
    """Sample texts and featurize each one, plus an excerpt so the model also learns short texts."""
    lang_count = (
        F.create_map(*map(F.lit, chain(*lang_counts.items())))[F.col("lang")]
        if lang_counts
        else 0
    )
    # Approximate rank of the row in a random ordering of its language's rows.
    rank = (F.xxhash64("doc_id", F.lit(seed)) / 2.0**64 + 0.5) * lang_count
    sample_df = usable.select("lang", rank.alias("rank"), sanitize_text().alias("text"))
    sample_df = sample_df.where(F.col("rank") <= most / max(len(lang_counts), 1))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            texts = batch["text"].to_pylist()
            excerpts = [
                text[max(len(text) - _EXCERPT_CHARS, 0) // 2 :] for text in texts
            ]
            for is_full_text, inputs in (
                (True, texts),
                (False, [e[:_EXCERPT_CHARS] for e in excerpts]),
            ):
                indices, values = zip(
                    *(_extract_features(text, letters) for text in inputs)
                )
                lengths = np.array(list(map(len, indices)))
                vectors = [
                    build_list_array(np.concatenate(part), lengths)
                    for part in (indices, values)
                ]
                columns = [
                    batch["lang"],
                    batch["rank"],
                    pa.repeat(is_full_text, len(batch)),
                    *vectors,
                ]
                yield pa.record_batch(
                    columns, ["lang", "rank", "whole", "indices", "values"]
                )

    schema = "lang string, rank double, whole boolean, indices array<int>, values array<float>"
    examples_df = sample_df.mapInArrow(featurize, schema)
    return examples_df.orderBy("rank", "lang", "whole", "indices").limit(2 * most)


def _fit_svms(sample_df: DataFrame, class_pairs: list[tuple], seed: int) -> np.ndarray:
    """Fit one SVM per pair of language sets, in the single task that holds the sample."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, examples = [], []
        for batch in batches:
            labels += batch["lang"].to_pylist()
            vectors = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("indices", "values")
            )
            examples += zip(*vectors)
        for _, group in groupby(class_pairs, lambda pair: pair[0] | pair[1]):
            signs = np.array(
                [[(lang in a) - (lang in b) for lang in labels] for a, b in group]
            )
            for weights in _run_dual_coordinate_descent(examples, signs.T, seed).T:
                yield pa.record_batch({"weights": [weights.copy()]})

    weights_df = sample_df.coalesce(1).mapInArrow(fit, "weights array<float>")
    return weights_df.toArrow()["weights"].to_numpy()


def _run_dual_coordinate_descent(
    examples: list[Features], signs: np.ndarray, seed: int
) -> np.ndarray:
    """Train one linear SVM per column of `signs`, separating examples labelled 1 from -1.

    An example's sign must be 0 in all columns or in none. Uses dual coordinate descent on the
    squared hinge loss, following Hsieh, Chang, Lin, Keerthi and Sundararajan, "A Dual Coordinate
    Descent Method for Large-scale Linear SVM" (2008).
    """
    weights = np.zeros((1 << _FEATURE_BITS, signs.shape[1]), np.float32)
    duals = np.zeros(signs.shape)
    diagonal = 1 / (2 * _SVM_COST)
    rng = np.random.default_rng(seed)
    for _ in range(_EPOCHS):
        for i in rng.permutation(np.flatnonzero(signs[:, 0])):
            indices, values = examples[i]
            gradients = (
                signs[i] * (values @ weights.take(indices, 0)) - 1 + diagonal * duals[i]
            )
            steps = np.maximum(-gradients / (1 + diagonal), -duals[i])
            if steps.any():
                duals[i] += steps
                weights[indices] += np.outer(values, np.float32(steps * signs[i]))
    return weights
