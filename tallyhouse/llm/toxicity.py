"""Ordinal toxicity severity scoring, trained on labelled documents.

Features are whole words and their four- to eight-byte prefixes, which capture inflected forms in
any language. Spark counts them over a sample of the labelled texts and selects those associated
with toxicity. An initial L1-regularised fit removes redundant, correlated features. The ordinal
regression is fitted on the rest and scores every text without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.ordinal import OrdinalModel, SparseRows
from tallyhouse.llm.rows import bounded_sample, join_by_id
from tallyhouse.llm.words import Words, chunks, lookup_indices, build_list_array, prose
from tallyhouse.workspace import ScratchSpace

_STEM_BYTES = range(4, 9)
# Feature selection thresholds. A candidate needs a minimum chi-squared statistic and toxic-to-clean
# frequency ratio, and is retained only if it reaches the minimum weight in the initial fit.
_SIGNIFICANCE_THRESHOLD = 15.0
_MIN_FREQUENCY_RATIO = 2.0
_MIN_FEATURE_IMPORTANCE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """The selected feature keys and an ordinal regression on those features and text length."""

    features: np.ndarray
    regression: OrdinalModel

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, mean ``severity``, median ``grade``, ``p_toxic`` and ``toxic``.

        A text is toxic if ``p_toxic``, the probability of a grade above 0, is at least
        ``threshold``. Null and blank texts score 0 on every output. Rows with null or duplicate ids
        are handled normally, with one result each. Empty input gives empty output.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches):
                words = _words(chunk)
                exceedance_probs = self.regression.exceeding(
                    _build_design_matrix(*_count_features(words, self.features))
                )
                exceedance_probs[words.counts == 0] = 0
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "severity": exceedance_probs.sum(axis=1),
                        "grade": (exceedance_probs >= 0.5).sum(axis=1),
                        "p_toxic": exceedance_probs[:, 0],
                        "toxic": exceedance_probs[:, 0] >= threshold,
                    }
                )

        schema = "doc_id bigint, severity double, grade bigint, p_toxic double, toxic boolean"
        return _select_valid_utf8(docs).mapInArrow(score_batches, schema)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    levels: int = 1,
    rows_per_class: int = 10_000,
    max_features: int = 2048,
) -> ToxicityModel:
    """Fit a model on ``labels`` of ``doc_id`` and ``grade`` (0 is clean, higher is more severe).

    For binary labels, ``levels`` splits each toxic grade into that many quantile bins, based on
    each text's weighted count of toxic features.

    Training uses at most ``rows_per_class`` documents from each of the clean and toxic classes,
    reweighted to the true class proportions, and at most ``max_features`` features. These two
    limits bound the data collected to the driver.

    Null and negative grades, and labels without a matching document, are ignored. Labels are
    deduplicated by id, keeping the highest grade. Unless both classes are present, the model never
    predicts toxic.
    """
    valid_labels = (
        labels.select("doc_id", F.col("grade").cast("bigint"))
        .filter(F.col("grade") >= 0)
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    class_filters = (F.col("grade") == 0, F.col("grade") > 0)
    with ScratchSpace() as scratch:
        valid_labels = scratch.store(valid_labels, "grades")
        class_counts = valid_labels.agg(*map(F.count_if, class_filters)).first()
        if not all(class_counts):
            always_clean_model = OrdinalModel(
                weights=np.zeros(1), thresholds=np.array([np.inf])
            )
            return ToxicityModel(np.zeros(0, np.int64), always_clean_model)
        class_samples = [
            bounded_sample(
                valid_labels.filter(class_filter),
                rows_per_class,
                F.col("doc_id"),
                count,
            )
            for class_filter, count in zip(class_filters, class_counts)
        ]
        sampled_labels = scratch.store(reduce(DataFrame.union, class_samples), "chosen")
        sample = scratch.store(
            join_by_id(_select_valid_utf8(docs), sampled_labels, "inner"), "sample"
        )
        ids, grades = (
            column.to_numpy()
            for column in sampled_labels.toArrow().sort_by("doc_id").columns
        )
        is_toxic = grades > 0
        features = _select_significant_features(
            sample, len(ids), int(is_toxic.sum()), max_features
        )
        counts, lengths = _collect_feature_counts(sample, features)

    sample_weights = np.where(
        is_toxic, class_counts[1] / is_toxic.sum(), class_counts[0] / (~is_toxic).sum()
    )
    sample_weights /= sample_weights.mean()
    selection_model = OrdinalModel.fit(
        _build_design_matrix(counts, lengths), is_toxic.astype(int), sample_weights
    )
    feature_mask = selection_model.weights[:-1] >= _MIN_FEATURE_IMPORTANCE
    counts = counts.with_columns(feature_mask)
    scores = counts.times(selection_model.weights[:-1][feature_mask])
    bin_edges = np.quantile(scores[is_toxic], np.arange(1, levels) / levels)
    refined_grades = np.where(
        is_toxic, (grades - 1) * levels + 1 + np.searchsorted(bin_edges, scores), 0
    )
    regression = OrdinalModel.fit(
        _build_design_matrix(counts, lengths), refined_grades, sample_weights
    )
    return ToxicityModel(features[feature_mask], regression)


def _select_valid_utf8(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )


def _words(chunk: pa.RecordBatch) -> Words:
    return Words(pc.utf8_lower(chunk["text"]), prose, lower=False)


def _iter_feature_occurrences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word positions and feature keys for whole words, then for each prefix length."""
    yield np.arange(len(words.starts)), words.hashes().view(np.int64)
    prefixes = words.heads()
    for prefix_length in _STEM_BYTES:
        positions = np.flatnonzero(words.lengths >= prefix_length)
        yield positions, (
            prefixes[positions] & np.uint64(256**prefix_length - 1)
        ).view(np.int64)


def _count_features(
    words: Words, features: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Return the document-feature count matrix and each document's word count."""
    vocabulary, flat_indices = pa.array(features), []
    for positions, keys in _iter_feature_occurrences(words):
        column = lookup_indices(keys, vocabulary)
        matched = np.flatnonzero(column >= 0)
        flat_indices.append(
            words.text_of(positions[matched]) * len(features) + column[matched]
        )
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    shape = (len(words.counts), len(features))
    return (
        SparseRows(*np.divmod(unique_indices, max(len(features), 1)), counts, shape),
        words.counts,
    )


def _build_design_matrix(counts: SparseRows, lengths: np.ndarray) -> SparseRows:
    """Log-scale the feature counts and append the log of the text length as the last column."""
    n_rows, n_features = counts.shape
    return SparseRows(
        np.concatenate([counts.row, np.arange(n_rows)]),
        np.concatenate([counts.column, np.full(n_rows, n_features)]),
        np.concatenate([np.log2(1 + counts.value), np.log10(1 + lengths) - 2]),
        (n_rows, n_features + 1),
    )


def _select_significant_features(
    sample: DataFrame, n_rows: int, n_toxic: int, max_features: int
) -> np.ndarray:
    """Return the keys of features overrepresented in toxic texts, using a chi-squared test."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, 2**22):
            words = _words(chunk)
            is_toxic = chunk["grade"].to_numpy() > 0
            for positions, keys in _iter_feature_occurrences(words):
                unique_keys, key_index = np.unique(keys, return_inverse=True)
                flat_indices = np.sort(
                    key_index * len(chunk) + words.text_of(positions)
                )
                key_index, doc_index = np.divmod(
                    flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(chunk)
                )
                toxic_freq = np.bincount(
                    key_index[is_toxic[doc_index]], minlength=len(unique_keys)
                )
                yield pa.record_batch(
                    {
                        "key": unique_keys,
                        "texts": np.bincount(key_index),
                        "toxic": toxic_freq,
                    }
                )

    doc_freq = F.col("texts")
    toxic_rate = n_toxic / n_rows
    residual = F.col("toxic") - toxic_rate * doc_freq
    clean_freq = doc_freq - F.col("toxic")
    is_overrepresented = F.col(
        "toxic"
    ) / toxic_rate >= _MIN_FREQUENCY_RATIO * clean_freq / (1 - toxic_rate)
    chi_squared = F.try_divide(
        residual**2, doc_freq * (1 - doc_freq / n_rows) * toxic_rate * (1 - toxic_rate)
    )
    top_features = (
        sample.mapInArrow(
            count_doc_frequencies, "key bigint, texts bigint, toxic bigint"
        )
        .groupBy("key")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(is_overrepresented & (chi_squared >= _SIGNIFICANCE_THRESHOLD))
        .orderBy(chi_squared.desc(), "key")
        .limit(max_features)
    )
    return np.array([row["key"] for row in top_features.collect()], np.int64)


def _collect_feature_counts(
    sample: DataFrame, features: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    """Run :func:`_count_features` on the sample and collect one row per id, ordered by id."""

    def count_batch_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            counts, lengths = _count_features(_words(chunk), features)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "words": lengths,
                    "columns": build_list_array(
                        counts.column.astype(np.int32), counts.row, len(chunk)
                    ),
                    "values": build_list_array(
                        counts.value.astype(np.int32), counts.row, len(chunk)
                    ),
                }
            )

    schema = "doc_id bigint, words bigint, columns array<int>, values array<int>"
    table = (
        sample.mapInArrow(count_batch_features, schema)
        .groupBy("doc_id")
        .agg(F.max(F.struct("words", "columns", "values")).alias("longest"))
        .select("doc_id", "longest.*")
        .toArrow()
        .sort_by("doc_id")
    )
    row = pc.list_parent_indices(table["columns"]).to_numpy()
    column, value = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return (
        SparseRows(row, column, value, (len(table), len(features))),
        table["words"].to_numpy(),
    )
