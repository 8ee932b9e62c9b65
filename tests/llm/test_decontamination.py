"""Tests for benchmark contamination detection. The questions and people in them are fictional."""

import re

from tallyhouse.llm import jobs
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.tables import BENCHMARK, DOCUMENTS
from tests.llm.corpus import random_words, collect_by_id, make_documents, sample_dir
from tests.support import make_dataframe, read_rows, to_sorted_rows

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market while {1} cycles {3} {4} to the lake. "
    "How much further than {5} does {1} travel, if {0} never turns back?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Alice", "Bob", 3, 12, "miles", "Alice")


def test_detects_only_consistent_parameter_substitutions(at_scale):
    filler = " ".join(random_words(1, 40))
    passage = random_words(2, 60)
    texts = [
        f"{filler} {BENCHMARK_ITEM} {filler}",
        BENCHMARK_ITEM.upper().replace(" ", "!!\n"),
        QUESTION_TEMPLATE.format("Zoë", "Éric", "1,200.5", "seven", "km", "Zoë"),
        " ".join(passage[20:33]),
        "so, what is the capital of peru",
        # The rest must not match: swapped or merged names, different wording, too little overlap.
        QUESTION_TEMPLATE.format("Zoë", "Éric", 4, 9, "km", "Éric"),
        QUESTION_TEMPLATE.format("Zoë", "Zoë", 4, 9, "km", "Zoë"),
        "Alice sells 3 miles of rope and Bob buys 12 miles. Who has more than Alice?",
        " ".join(passage[20:32]),
        f"what is the capital {filler} too short",
    ]
    items = [
        BENCHMARK_ITEM,
        " ".join(passage),
        "What is the capital of Peru?",
        "too short",
        "",
        None,
    ]
    matches_df = find_contamination(
        make_documents(at_scale, texts),
        make_dataframe(at_scale, BENCHMARK, enumerate(items)),
    )
    assert to_sorted_rows(matches_df) == [
        (0, 0, 28, 1.0, 40, False),
        (1, 0, 28, 1.0, 0, False),
        (2, 0, 28, 1.0, 0, True),
        (3, 1, 13, 13 / 60, 0, False),
        (4, 2, 6, 1.0, 1, False),
    ]


def test_matches_across_insertions_but_not_across_documents(spark):
    words = random_words(3, 20)
    texts = [
        [*words[:10], "inserted", *words[10:]],
        words[:7],
        words[7:14],
        words * 2000,
    ]
    docs_df = make_dataframe(
        spark, "doc_id bigint, text string", enumerate(map(" ".join, texts))
    ).coalesce(1)
    matches_df = find_contamination(
        docs_df, make_dataframe(spark, BENCHMARK, [(5, " ".join(words))] * 2)
    )
    assert to_sorted_rows(matches_df.select("doc_id", "item_id", "matched_words")) == [
        (0, 5, 20),
        (3, 5, 20),
    ]


def test_report_flags_only_documents_with_long_ngram_overlap(spark):
    def get_ngrams(text, n):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + n]) for start in range(len(words) - n + 1)}

    def find_overlapping_docs(n):
        benchmark_ngrams = set().union(*(get_ngrams(row["text"], n) for row in items))
        return {
            row["doc_id"]
            for row in docs
            if benchmark_ngrams & get_ngrams(row["text"], n)
        }

    docs, items = (read_rows(spec, sample_dir()) for spec in (DOCUMENTS, BENCHMARK))
    report = collect_by_id(jobs.contamination_report(spark, sample_dir()))
    flagged_ids = {doc_id for doc_id, row in report.items() if row["contaminated"]}
    assert len(report) == len(docs) and set() < find_overlapping_docs(
        13
    ) <= flagged_ids <= find_overlapping_docs(8)
