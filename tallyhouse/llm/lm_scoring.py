"""Score documents by their marginal probability over all subword segmentations.

Subword pieces come from an existing vocabulary. Its scores weight the segmentations of each word in
the training corpus, and the resulting expected piece counts adapt the weights to that corpus.
A word-level unigram model with add-one smoothing serves as the baseline.

Text is split on ASCII whitespace with A-Z lowercased, and each document gets one end-of-text token.
Pieces never cross word boundaries, so a document's lattice is its word lattices concatenated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.lattice import END_OF_TEXT, Lattice, Vocabulary
from tallyhouse.llm.words import (
    Words,
    chunks,
    lookup_indices,
    build_list_array,
    not_space,
)
from tallyhouse.operators.skew import skew_join, repartition_for_workload
from tallyhouse.workspace import ScratchSpace, materialize

_MAX_COMMON_WORD_LENGTH = 32
_TEXT_BYTES_PER_BATCH = 2**22
_WORD_BYTES_PER_BATCH = 2**18

_PARTIAL_SCORES_SCHEMA = """
    doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double,
    rare array<struct<word binary, times bigint>>
"""


@dataclass(frozen=True)
class LanguageModel:
    """Subword probabilities and the materialized ``count`` of each ``word`` seen in training."""

    vocabulary: Vocabulary
    word_counts: DataFrame
    tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame, max_common_words: int = 250_000) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

        Both scores are log10 probabilities of the whole text: ``score`` from the subword lattice
        and ``base_score`` from the word-level baseline. Known tokens are those seen in training.

        Each task receives a lookup table of up to ``max_common_words`` of the most frequent short
        words. The rest are looked up with a join, which the frequent words therefore cannot skew.

        Null or blank text has only the end-of-text token. Every input row produces one output row,
        including rows with null or duplicate IDs. Empty input produces empty output.
        """
        lattice = Lattice(self.vocabulary)
        common_words = self._most_frequent(max_common_words, lattice)
        texts = docs.select(F.col("doc_id").cast("bigint"), "text")
        with ScratchSpace() as scratch:
            # Materialize row IDs before using them so that task retries cannot change them.
            partial_scores = _compute_partial_scores(texts, common_words, lattice)
            with_row_ids = partial_scores.withColumn(
                "row", F.monotonically_increasing_id()
            )
            partial_scores = scratch.store(with_row_ids, "partial-scores")
            rare_words = partial_scores.select("row", F.inline("rare"))
            rare_totals = (
                skew_join(rare_words, self.word_counts, ["word"], ["row"])
                .groupBy("row")
                .agg(
                    F.sum("times").alias("rare_known"),
                    F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias(
                        "rare_logs"
                    ),
                )
            )
            log_counts = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
            log_total = math.log10(self.tokens + self.distinct_tokens + 1)
            scores = partial_scores.join(rare_totals, "row", "left").select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias(
                    "n_known"
                ),
                (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
                "score",
            )
            return materialize(scores, "scores")

    def _most_frequent(self, max_words: int, lattice: Lattice) -> pa.Table:
        """Collect up to ``max_words`` frequent short words with their ``count`` and ``log_prob``.

        Words are selected in whole log2 count buckets, starting with the highest.
        """
        count_bucket = F.floor(F.log2("count"))
        short_words = self.word_counts.filter(
            F.length("word") <= _MAX_COMMON_WORD_LENGTH
        )
        min_bucket, running_total = math.inf, 0
        for bucket, size in sorted(
            short_words.groupBy(count_bucket).agg(F.count("*")).collect(), reverse=True
        ):
            if (running_total := running_total + size) <= max_words:
                min_bucket = bucket

        def add_log_probs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, _WORD_BYTES_PER_BATCH, "word"):
                yield chunk.append_column(
                    "log_prob", pa.array(lattice.log_probs(chunk["word"]))
                )

        schema = "word binary, count bigint, log_prob double"
        return (
            short_words.filter(count_bucket >= min_bucket)
            .mapInArrow(add_log_probs, schema)
            .toArrow()
            .combine_chunks()
        )


def fit_language_model(
    docs: DataFrame, vocabulary: Vocabulary, prior_weight: float = 10_000
) -> LanguageModel:
    """Count all tokens in the corpus and adapt the vocabulary's weights to those counts.

    The original weights act as a prior worth ``prior_weight`` observed pieces, so an empty corpus
    leaves them unchanged. The set of pieces never changes. Null text is treated as empty, and
    duplicate rows are each counted.
    """
    lattice = Lattice(vocabulary)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, 2 * _TEXT_BYTES_PER_BATCH):
            words, token_ids, _ = _tokenize(chunk["text"])
            yield pa.record_batch({"word": words, "count": np.bincount(token_ids)})

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary.log_probs))
        for chunk in chunks(batches, _WORD_BYTES_PER_BATCH, "word"):
            counts += lattice.expected_counts(chunk["word"], chunk["count"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_words, "word binary, count bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    num_tokens, num_distinct = word_counts.agg(F.sum("count"), F.count("*")).first()

    piece_counts = repartition_for_workload(
        word_counts, ["word"], num_distinct
    ).mapInArrow(count_pieces, "piece bigint, uses double")
    piece_counts = (
        piece_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    )
    expected_counts = np.zeros(len(vocabulary.pieces))
    expected_counts[piece_counts["piece"].to_numpy()] = piece_counts["uses"].to_numpy()
    return LanguageModel(
        vocabulary.adapted(expected_counts, prior_weight),
        word_counts,
        num_tokens or 0,
        num_distinct,
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary, plus the token ID and document index of every occurrence."""
    words = Words(texts, not_space)
    encoded = words.array().dictionary_encode()
    dictionary = pa.concat_arrays(
        [encoded.dictionary.cast(pa.binary()), pa.array([END_OF_TEXT])]
    )
    doc_indices = np.arange(len(texts))
    token_ids = np.append(
        encoded.indices.to_numpy(), np.full(len(texts), len(dictionary) - 1)
    )
    return (
        dictionary,
        token_ids,
        np.append(np.repeat(doc_indices, words.counts), doc_indices),
    )


def _compute_partial_scores(
    texts: DataFrame, common_words: pa.Table, lattice: Lattice
) -> DataFrame:
    """Compute the lattice ``score``, baseline sums over common words and ``rare`` word counts."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.append(np.log10(common_words["count"].to_numpy() + 1), 0)
        log_probs = np.append(common_words["log_prob"].to_numpy(), 0)
        for chunk in chunks(batches, _TEXT_BYTES_PER_BATCH):
            words, token_ids, doc_indices = _tokenize(chunk["text"])
            common_indices = lookup_indices(words, common_words["word"])
            word_log_probs = log_probs[common_indices]
            rare_batch = pa.record_batch({"word": words.filter(common_indices < 0)})
            rare_chunks = chunks([rare_batch], _WORD_BYTES_PER_BATCH, "word")
            word_log_probs[common_indices < 0] = np.hstack(
                [[], *(lattice.log_probs(batch[0]) for batch in rare_chunks)]
            )

            is_rare = (common_indices < 0)[token_ids]
            doc_token_keys, counts = np.unique(
                doc_indices[is_rare] * len(words) + token_ids[is_rare],
                return_counts=True,
            )
            rare_doc_indices, rare_token_ids = np.divmod(doc_token_keys, len(words))
            rare_words = pa.StructArray.from_arrays(
                [words.take(rare_token_ids), counts], ["word", "times"]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": np.bincount(doc_indices),
                    "n_known": np.bincount(doc_indices[~is_rare], minlength=len(chunk)),
                    "log_counts": np.bincount(
                        doc_indices, log_counts[common_indices][token_ids]
                    ),
                    "score": np.bincount(doc_indices, word_log_probs[token_ids])
                    / math.log(10),
                    "rare": build_list_array(rare_words, rare_doc_indices, len(chunk)),
                }
            )

    return texts.mapInArrow(score_batches, _PARTIAL_SCORES_SCHEMA)
