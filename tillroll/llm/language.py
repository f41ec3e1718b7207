"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled document. The model is a matrix of log probabilities with
one row per language and one column per hash bucket, so its size is independent of the corpus size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from tillroll.llm.documents import apply_text_kernel, unpack_row
from tillroll.llm.words import SPACE, rebatch_by_text_size

UNDETERMINED = "und"
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS

# Caps the broadcast matrix at 128 MiB. Training rejects more labels, as they are more likely ids than languages.
MAX_LANGUAGES = 256

_TALLIES = "lang string, bucket long, count double"
_PREDICTION = "lang_pred string, score double"


def _normalize_code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower-cased code points, with one space around each run of letters, and their text indices."""
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) for text in padded]
    )
    letter_lookup = np.bincount(code_points) > 0
    letter_lookup[letter_lookup] = [
        chr(code_point).isalpha() for code_point in np.flatnonzero(letter_lookup)
    ]
    is_letter = letter_lookup[code_points]
    keep_mask = (
        is_letter | np.roll(is_letter, 1) | (text_indices != np.roll(text_indices, 1))
    )
    keep_mask[0] = True
    return np.where(is_letter, code_points, SPACE)[keep_mask], text_indices[keep_mask]


def _count_ngrams(
    texts: list[bytes], longest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse n-gram counts as (text index, bucket, count) arrays. A text without letters has no entries."""
    code_points, text_indices = _normalize_code_points(texts)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    packed_keys = []
    for offset in range(min(longest, len(code_points))):
        hashes = ((hashes[:-1] ^ hashes[:-1] >> 15) + code_points[offset:]) * 0x9E3779B1
        start_text_indices = text_indices[: len(hashes)]
        is_ngram = (
            start_text_indices == text_indices[offset:]
            if offset
            else code_points != SPACE
        )
        packed_keys.append(
            (start_text_indices << BUCKET_BITS | hashes >> 32 - BUCKET_BITS)[is_ngram]
        )
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return packed_keys >> BUCKET_BITS, packed_keys & BUCKETS - 1, counts


def _count_partition_ngrams(
    batches: Iterable[pa.RecordBatch], longest: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's n-gram counts per language and bucket. Bucket -1 holds the document count."""
    totals = defaultdict(lambda: np.zeros(BUCKETS + 1))
    for block in rebatch_by_text_size(batches):
        text_indices, buckets, counts = _count_ngrams(
            block["text"].to_pylist(), longest
        )
        labels = block["lang"].dictionary_encode()
        label_indices = labels.indices.to_numpy()
        for index, language in enumerate(labels.dictionary.to_pylist()):
            language_mask = (label_indices == index)[text_indices]
            totals[language][1:] += np.bincount(
                buckets[language_mask], counts[language_mask], BUCKETS
            )
            totals[language][0] += np.count_nonzero(label_indices == index)
        _validate_language_count(len(totals))
    for language, total in totals.items():
        nonzero = np.flatnonzero(total)
        yield pa.record_batch(
            {
                "lang": [language] * len(nonzero),
                "bucket": nonzero - 1,
                "count": total[nonzero],
            }
        )


def _validate_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_gram: int


def train_language_model(
    docs: DataFrame, longest_gram: int = 3, smoothing: float = 0.5
) -> LanguageModel:
    """Train on the full text of every row with non-null ``text`` and ``lang``. Duplicate rows each count.

    N-grams not seen in any language are ignored at prediction time; all others get additive smoothing.
    """
    labelled = docs.select(
        col("lang").cast("string"), col("text").cast("binary")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        partial(_count_partition_ngrams, longest=longest_gram), _TALLIES
    )
    totals = partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    by_language = totals.groupBy("lang").agg(
        collect_list(struct("bucket", "count")).alias("cells")
    )
    language_table = by_language.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
    _validate_language_count(len(language_table))

    counts = np.zeros((len(language_table), BUCKETS + 1))
    for row, cells in zip(counts, language_table["cells"]):
        row[cells.values.field("bucket").to_numpy() + 1] = cells.values.field(
            "count"
        ).to_numpy()
    doc_counts = counts[:, 0]
    ngram_counts = counts[:, 1:]
    is_observed = ngram_counts.any(axis=0)
    smoothed = ngram_counts[:, is_observed] + smoothing
    log_probabilities = np.zeros(ngram_counts.shape, np.float32)
    log_probabilities[:, is_observed] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    log_priors = np.log(doc_counts / max(doc_counts.sum(), 1))
    return LanguageModel(
        tuple(language_table["lang"].to_pylist()),
        log_priors,
        log_probabilities,
        longest_gram,
    )


def _predict(
    texts: list[bytes], log_probabilities: np.ndarray, model: LanguageModel
) -> pa.Array:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    text_indices, buckets, counts = _count_ngrams(texts, model.longest_gram)
    if len(log_probabilities) and len(text_indices):
        starts = np.flatnonzero(np.diff(text_indices.astype(np.int64), prepend=-1))
        counts = counts.astype(np.float64)
        log_joint = np.stack(
            [
                np.add.reduceat(row[buckets] * counts, starts)
                for row in log_probabilities
            ],
            axis=1,
        )
        log_joint += model.log_priors
        languages[text_indices[starts]] = np.array(model.languages, object)[
            log_joint.argmax(axis=1)
        ]
        scores[text_indices[starts]] = 1 / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each row's most likely language as ``lang_pred`` and its posterior probability as ``score``.

    Only ``text`` is used for prediction. Ties go to the language that sorts first. A text that is null or has
    no letters gets ``und`` with score 0, as does every text if the model is empty.
    """
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    model_metadata = LanguageModel(
        model.languages, model.log_priors, np.empty(0), model.longest_gram
    )
    prediction = apply_text_kernel(
        lambda texts: _predict(texts, broadcast_matrix.value, model_metadata),
        _PREDICTION,
    )
    predictions_df = docs.select(struct("*").alias("row"), prediction.alias("found"))
    return unpack_row(
        predictions_df, docs, lang_pred=col("found.lang_pred"), score=col("found.score")
    )
