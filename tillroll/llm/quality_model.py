"""A quality classifier that fits an ordinal regression of graded ratings on hashed text features.

A single weight vector scores each text, and ordered thresholds convert the score into the probability of
reaching each grade. The features are hashes of a text's words and of their stems at several lengths, plus
indicators for the bin edges that a few text ratios exceed. Features are binary, so one insult has the same
weight in a long text as in a short one. A repeated word or stem adds a second feature, which distinguishes
consistent usage from a chance match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    log,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.documents import apply_text_kernel, unpack_row
from tillroll.llm.ordinal import fit_cumulative_link, sigmoid
from tillroll.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    TokenizedTexts,
    build_list_array,
)
from tillroll.operators.ranking import top_k_per_group
from tillroll.workspace import materialize

STEM_LENGTHS = range(4, 9)
RATIO_BIN_EDGES = np.array([0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7])
CHARACTER_CLASSES = (b"#*$%&|<>!=_~^", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789")

_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(CHARACTER_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)

# XOR a feature with this mask to derive the feature indicating that it is repeated.
_REPEATED_FEATURE_SALT = 0x5555_5555_5555


def _count_features(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, 48-bit feature) pairs, packed into integers, and their counts."""
    return np.unique(
        text_indices << 48 | (hashes >> 16).astype(np.int64), return_counts=True
    )


def _compute_ratios(texts: list[bytes], words: TokenizedTexts) -> np.ndarray:
    """Compute each text's repeated trigrams and symbols per word, and its uppercase letters and digits per byte."""
    starts = words.window_starts(3)
    trigrams, _ = _count_features(
        words.owner[starts], words.run_hashes(starts, starts + 3)
    )
    repeats = np.maximum(words.counts - 2, 0) - np.bincount(
        trigrams >> 48, minlength=len(texts)
    )
    classes = [text.translate(_BYTE_TO_CLASS) for text in texts]
    symbols, capitals, digits = (
        [text.count(class_id) for text in classes] for class_id in (1, 2, 3)
    )
    sizes = [len(text) for text in texts]
    return np.array([repeats, symbols, capitals, digits]) / np.maximum(
        [words.counts] * 2 + [sizes] * 2, 1
    )


def _extract_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and features, sorted by text index."""
    words = TokenizedTexts(texts, ALPHANUMERIC_TRANSLATION)
    stems = {
        length: np.flatnonzero(words.ends - words.starts > length)
        for length in STEM_LENGTHS
    }
    ratio_indices, text_indices, bin_indices = np.nonzero(
        _compute_ratios(texts, words)[:, :, None] > RATIO_BIN_EDGES
    )
    bin_features = (ratio_indices * len(RATIO_BIN_EDGES) + bin_indices).astype(
        np.uint64
    ) << 16
    packed, counts = _count_features(
        np.concatenate(
            [
                text_indices,
                words.owner,
                *(words.owner[indices] for indices in stems.values()),
            ]
        ),
        np.concatenate(
            [
                bin_features,
                words.hashes(),
                *(~words.hashes(n)[indices] for n, indices in stems.items()),
            ]
        ),
    )
    packed = np.sort(
        np.concatenate([packed, packed[counts > 1] ^ _REPEATED_FEATURE_SALT])
    )
    return packed >> 48, packed & (1 << 48) - 1


def _extract_feature_lists(texts: list[bytes]) -> pa.Array:
    text_indices, features = _extract_features(texts)
    return build_list_array(np.bincount(text_indices, minlength=len(texts)), features)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. ``grades``, the ``thresholds`` between them and the weighted ``features`` are all ascending."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def _build_training_sample(
    docs: DataFrame, ratings: DataFrame, max_ratings: int
) -> DataFrame:
    """Sample the ratings and return the ``features`` and lowest ``grade`` of each distinct text."""
    valid_ratings = ratings.select("doc_id", col("grade").cast("int")).dropna()
    sampled_ratings = valid_ratings.groupBy("doc_id").agg(F.min("grade").alias("grade"))
    sampled_ratings = sampled_ratings.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_ratings
    )
    rated_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_ratings), "doc_id"
    )
    features = apply_text_kernel(_extract_feature_lists, "array<long>").alias(
        "features"
    )
    featurized = rated_docs.select(xxhash64("text").alias("version"), "grade", features)
    deduplicated = top_k_per_group(featurized, "version", ["grade"], 1).drop("position")
    materialized = materialize(deduplicated, "rated-texts")
    # Several texts may share a rated ID, so apply the limit again.
    sampled_versions = (
        materialized.select("version").orderBy("version").limit(max_ratings)
    )
    return materialized.join(broadcast(sampled_versions), "version", "left_semi")


def _select_features(
    sample: DataFrame, grade_counts: dict[int, int], min_evidence: float
) -> np.ndarray:
    """Select features whose grade distribution differs from the overall one, using a likelihood-ratio test."""
    observed = [count_if(col("grade") == grade) for grade in grade_counts]
    expected = [
        F.count("*") * count / sum(grade_counts.values())
        for count in grade_counts.values()
    ]
    terms = (
        when(obs > 0, obs * log(obs / exp)).otherwise(0)
        for obs, exp in zip(observed, expected)
    )
    occurrences = sample.select("grade", explode("features").alias("feature"))
    scored = occurrences.groupBy("feature").agg((2 * sum(terms)).alias("evidence"))
    return np.sort(
        scored.filter(col("evidence") >= min_evidence)
        .select("feature")
        .toArrow()["feature"]
        .to_numpy()
    )


def _lookup_feature_indices(
    vocabulary: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the features found in the sorted vocabulary, and their vocabulary indices."""
    indices = np.searchsorted(vocabulary, features)
    is_known = np.append(vocabulary, -1)[indices] == features
    return is_known, indices[is_known]


def _encode_feature_indices(
    batches: Iterable[pa.RecordBatch], telling: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode each text as the indices of its selected features, which greatly reduces the data to collect."""
    for batch in batches:
        feature_lists = batch["features"]
        is_known, columns = _lookup_feature_indices(
            telling.value, feature_lists.flatten().to_numpy()
        )
        counts = np.bincount(
            pc.list_parent_indices(feature_lists).to_numpy()[is_known],
            minlength=len(batch),
        )
        yield batch.select(["version", "grade"]).append_column(
            "columns", build_list_array(counts, columns.astype(np.int32))
        )


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_ratings: int = 20_000,
    min_evidence: float = 10.0,
    penalty: float = 0.025,
    iterations: int = 200,
) -> QualityModel:
    """Fit the model to ``ratings``, which has a ``doc_id`` and an integer ``grade`` (higher is better).

    Training uses at most ``max_ratings`` rated documents, sampled by a hash of the ID. Spark extracts their
    features and selects those that reach ``min_evidence``; only the resulting matrix is collected. Ratings
    with a null ID or grade, or with no matching document, are ignored. Multiple ratings of one document or
    of identical texts are deduplicated to the lowest. With fewer than two distinct grades, all texts get the
    same scores.

    The sparsity regularization strength is ``penalty`` times the square root of the number of ratings, the
    rate at which spurious associations grow. Otherwise, the many noisy weights in a long text would dominate
    the informative ones.
    """
    sample = _build_training_sample(docs, ratings, max_ratings)
    grade_counts = dict(sorted(sample.groupBy("grade").count().collect()))
    grades = np.array(list(grade_counts), np.int64)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.empty(0, np.int64), np.empty(0))

    features = _select_features(sample, grade_counts, min_evidence)
    encode = partial(
        _encode_feature_indices,
        telling=docs.sparkSession.sparkContext.broadcast(features),
    )
    matrix = sample.mapInArrow(
        encode, "version long, grade int, columns array<int>"
    ).toArrow()
    matrix = matrix.sort_by("version").combine_chunks()
    index_lists = matrix["columns"].chunk(0)
    levels = np.searchsorted(grades, matrix["grade"].to_numpy())
    rows = np.repeat(
        np.arange(len(index_lists), dtype=np.int32),
        index_lists.value_lengths().to_numpy(),
    )
    columns = index_lists.flatten().to_numpy()
    reg_strength = penalty * len(levels) ** 0.5
    weights, thresholds = fit_cumulative_link(
        rows, columns, levels, len(features), reg_strength, iterations
    )
    return QualityModel(
        grades, thresholds, features[weights != 0], weights[weights != 0]
    )


def _predict_grades(
    texts: list[bytes], model: QualityModel, min_grade: int
) -> pa.Array:
    text_indices, features = _extract_features(texts)
    is_known, feature_indices = _lookup_feature_indices(model.features, features)
    scores = np.bincount(
        text_indices[is_known], model.weights[feature_indices], len(texts)
    ).astype(np.float64)
    # Column k is P(grade >= grades[k]); the last column is the probability of exceeding the highest grade.
    cumulative_probs = sigmoid(
        scores[:, None] - np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    )
    expected_grade = pa.nulls(len(texts), pa.float64())
    tail_prob = np.ones(len(texts))
    if len(model.grades):
        expected_grade = -np.diff(cumulative_probs) @ model.grades
        tail_prob = cumulative_probs[:, np.searchsorted(model.grades, min_grade)]
    tail_prob = np.where([bool(text.strip()) for text in texts], tail_prob, 0)
    return pa.StructArray.from_arrays(
        [expected_grade, tail_prob], ["expected_grade", "tail_probability"]
    )


def _with_predictions(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float
) -> DataFrame:
    """Return each document as a ``row`` struct, with its prediction in a ``verdict`` struct."""
    kernel = partial(_predict_grades, model=model, min_grade=min_grade)
    prediction = apply_text_kernel(
        kernel, "expected_grade double, tail_probability double"
    )
    scored = docs.select(struct("*").alias("row"), prediction.alias("verdict"))
    is_kept = col("verdict.tail_probability") >= min_probability
    return scored.withColumn("verdict", col("verdict").withField("kept", is_kept))


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, the ``tail_probability`` of ``min_grade`` or better, and a ``kept`` flag.

    A null or blank text has tail probability 0. A model trained on no ratings predicts a null grade
    and keeps all non-blank texts.
    """
    new_columns = {
        name: col("verdict")[name]
        for name in ("expected_grade", "tail_probability", "kept")
    }
    return unpack_row(
        _with_predictions(docs, model, min_grade, min_probability), docs, **new_columns
    )


def select_documents(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``grade_documents`` flags as ``kept``, without adding columns."""
    return (
        _with_predictions(docs, model, min_grade, min_probability)
        .filter("verdict.kept")
        .select("row.*")
    )
