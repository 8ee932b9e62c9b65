"""Tests comparing lattice scores to brute-force enumeration and the baseline to token counts."""

import math
import os
import struct
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.lattice import Lattice, Vocabulary
from tallyhouse.llm.lm_scoring import fit_language_model
from tallyhouse.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    sample_dir,
    write_sample_with_texts,
    split,
)
from tests.support import to_records

WEIGHTS = {
    "": 2,
    " ": 3,
    "a": 5,
    "b": 4,
    "ab": 3,
    " a": 2,
    "ba": 1,
    " aba": 1,
    "é": 1,
    "bé": 2,
}
VOCABULARY = Vocabulary.of(
    {piece.encode(): weight for piece, weight in WEIGHTS.items()}
)


def segmentations(vocabulary, remaining):
    """Yield every segmentation of a byte string as a list of piece IDs."""
    if not remaining:
        yield []
    for piece_id, piece in enumerate(vocabulary.pieces):
        if piece and remaining.startswith(piece):
            yield from (
                [piece_id, *tail]
                for tail in segmentations(vocabulary, remaining[len(piece) :])
            )


def probability(vocabulary, path):
    return math.exp(vocabulary.log_probs[path].sum())


def test_forward_backward_matches_brute_force_enumeration():
    words = [
        "".join(letters)
        for size in (1, 2, 3, 4)
        for letters in product("abé", repeat=size)
    ]
    words = [word.encode() for word in [*words, "abababa", "a\0\U0001f600"]]
    word_counts = np.arange(1, len(words) + 1)
    expected_counts = Counter()
    expected_log_probs = []
    for word, count in zip(words, word_counts):
        paths = list(segmentations(VOCABULARY, b" " + word))
        marginal_prob = sum(probability(VOCABULARY, path) for path in paths)
        expected_log_probs.append(math.log(marginal_prob))
        for path in paths:
            for piece_id in path:
                expected_counts[piece_id] += (
                    count * probability(VOCABULARY, path) / marginal_prob
                )

    lattice = Lattice(VOCABULARY)
    assert lattice.log_probs(pa.array(words)) == pytest.approx(expected_log_probs)
    piece_counts = lattice.expected_counts(pa.array(words), word_counts)
    assert piece_counts == pytest.approx(
        [expected_counts[piece_id] for piece_id in range(len(piece_counts))]
    )


@pytest.mark.parametrize(
    ("scores", "ratio"), [((-0.5, -2.0), math.exp(1.5)), ((-7, -90), 2)]
)
def test_sentencepiece_scores_are_read_as_log_probs_or_ranks(tmp_path, scores, ratio):
    def encode_piece(piece, score, piece_type):
        """Serialize one piece in the SentencePiece model protobuf format."""
        text = piece.encode()
        fields = struct.pack(
            f"<BB{len(text)}sBfBB", 0x0A, len(text), text, 0x15, score, 0x18, piece_type
        )
        return bytes([0x0A, len(fields)]) + fields

    model_file = tmp_path / "pieces.model"
    model_file.write_bytes(
        encode_piece("<unk>", 0, 2)
        + encode_piece("▁a", scores[0], 1)
        + encode_piece("bc", scores[1], 1)
    )
    vocabulary = Vocabulary.from_sentencepiece(str(model_file))
    log_prob = dict(zip(vocabulary.pieces, vocabulary.log_probs))
    assert math.exp(log_prob[b" a"] - log_prob[b"bc"]) == pytest.approx(ratio)


def test_very_long_word_does_not_underflow():
    (score,) = Lattice(VOCABULARY).log_probs(pa.array([b"b" * 200_000]))
    log_prob = dict(zip(VOCABULARY.pieces, VOCABULARY.log_probs))
    assert score == pytest.approx(log_prob[b" "] + 200_000 * log_prob[b"b"])


@pytest.mark.parametrize("common_words", [0, 2, 100])
def test_score_is_marginal_log_prob_regardless_of_lookup_strategy(
    at_scale, common_words
):
    texts = ["ab AB\nab ab", "aba bé", None, "ba ab"]
    model = fit_language_model(
        make_documents(at_scale, texts[:3]), VOCABULARY, prior_weight=5
    )
    scores = collect_by_id(model.score(make_documents(at_scale, texts), common_words))

    assert np.exp(model.vocabulary.log_probs).sum() == pytest.approx(1)
    for doc_id, text in enumerate(texts):
        encoded_text = "".join(f" {word}" for word in split(text)).encode()
        paths = segmentations(model.vocabulary, encoded_text)
        marginal_prob = sum(probability(model.vocabulary, [*path, 0]) for path in paths)
        assert scores[doc_id]["score"] == pytest.approx(math.log10(marginal_prob))
    # The training data has 9 tokens of 4 types: "ab" occurs 4 times, EOS 3 times and "ba" never.
    assert scores[3]["base_score"] == pytest.approx(math.log10(1 * 5 * 4 / 14**3))
    assert (scores[3]["n_tokens"], scores[3]["n_known"]) == (3, 2)


def test_report_matches_reference_unigram_counts(spark, tmp_path):
    data_dir, texts = write_sample_with_texts(tmp_path)
    tokens_by_id = {doc_id: [*split(text), None] for doc_id, text in texts.items()}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens_by_id[doc_id]
    )
    smoothed_total = counts.total() + len(counts) + 1
    report = collect_by_id(jobs.likelihood_report(spark, data_dir))

    assert report.keys() == texts.keys()
    for doc_id, doc_tokens in tokens_by_id.items():
        assert -math.inf < report[doc_id].pop("score") < 0
        assert report[doc_id] == {
            "held_out": doc_id in held_out_ids,
            "n_tokens": len(doc_tokens),
            "n_known": sum(token in counts for token in doc_tokens),
            "train_tokens": counts.total(),
            "base_score": pytest.approx(
                sum(math.log10((counts[t] + 1) / smoothed_total) for t in doc_tokens)
            ),
        }


def test_training_improves_held_out_likelihood_and_ranks_reversed_text_lower(spark):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)
    vocabulary = Vocabulary.from_sentencepiece(model_file)
    docs_df = DOCUMENTS.read(spark, sample_dir())
    texts = [
        row["text"]
        for row in to_records(docs_df.filter("doc_id % 10 = 0 AND n_chars > 200"))
    ]
    trained_model = fit_language_model(docs_df.filter("doc_id % 10 > 0"), vocabulary)
    untrained_model = fit_language_model(docs_df.limit(0), vocabulary)

    def score_texts(model, texts):
        rows_by_id = collect_by_id(model.score(make_documents(spark, texts)))
        return np.array([rows_by_id[doc_id]["score"] for doc_id in range(len(texts))])

    assert untrained_model.vocabulary.log_probs == pytest.approx(vocabulary.log_probs)
    held_out_scores = score_texts(trained_model, texts)
    assert all(held_out_scores > score_texts(untrained_model, texts))
    assert all(
        held_out_scores > score_texts(trained_model, [text[::-1] for text in texts])
    )
