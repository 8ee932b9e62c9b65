"""Test all operators and stages on nulls, duplicates, long texts, column conflicts and empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import jobs
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.exact_dedup import exact_duplicates
from tallyhouse.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    generate_training_pages,
)
from tallyhouse.llm.lattice import Vocabulary
from tallyhouse.llm.license_scan import scan_licenses
from tallyhouse.llm.lm_scoring import fit_language_model
from tallyhouse.llm.near_dedup import near_duplicates
from tallyhouse.llm.quotations import thread_messages
from tallyhouse.llm.secret_scan import ScanLedger, scan_versions
from tallyhouse.llm.tables import BENCHMARK, DOCUMENTS
from tallyhouse.workspace import new_shared_path
from tests.llm.corpus import random_words, sample_dir
from tests.support import make_dataframe, to_records

DUPLICATE_TEXT = "a text of more than five words"
# The token at the end of the long text is a fake credential.
LONG_TEXT = " ".join(random_words(1, 1000) * 200) + " token=abcdefgh MIT License"
ROWS = [
    (None, "no id", "en", "a", 5),
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \n", "en", "b", 2),
    *[(4, DUPLICATE_TEXT, "en", "b", 30)] * 2,
    (5, DUPLICATE_TEXT, "en", None, 30),
    (6, LONG_TEXT, "en", "a", len(LONG_TEXT)),
]
CONFLICTING_COLUMN_NAMES = """
    at blob bucket carrier content copies copy count digest grade group id kept key message rank
    row score size slice target thread toxic weight window word
""".split()


def extracted(docs):
    html = F.concat(F.lit("<article><p>"), "text")
    pages = docs.withColumns(
        {"page_id": F.col("doc_id"), "url": F.col("source"), "html": html}
    )
    model = fit_extractor(generate_training_pages(pages, layouts=12))
    return extract_main_text(pages, model).withColumnRenamed("page_id", "doc_id")


def threaded(docs):
    columns = {
        "conv_id": F.col("doc_id"),
        "turn": F.col("n_chars"),
        "role": F.col("source"),
    }
    return thread_messages(docs.withColumns(columns)).withColumnRenamed(
        "conv_id", "doc_id"
    )


def scanned(docs):
    spark = docs.sparkSession
    return scan_versions(docs, ScanLedger(spark, new_shared_path(spark, "ledger").path))


OPERATORS = {
    "secrets": scanned,
    "near copies": near_duplicates,
    "mix": jobs.plan_mix,
    "copies": exact_duplicates,
    "threads": threaded,
    "severity": lambda docs: jobs.toxicity_model(docs.sparkSession, sample_dir()).score(
        docs
    ),
    "licenses": scan_licenses,
    "leaks": lambda docs: find_contamination(
        docs, make_dataframe(docs.sparkSession, BENCHMARK, [(None, DUPLICATE_TEXT)])
    ),
    "pages": extracted,
    "likelihood": lambda docs: fit_language_model(docs, Vocabulary.of({b"a": 1})).score(
        docs
    ),
}
STAGES = {
    name: lambda docs, stage=stage: stage(docs.sparkSession, docs, sample_dir())
    for name, stage in corpus_pipeline.STAGES
}

# Maps each operator to a value extractor and the expected values by doc_id.
EXPECTED = {
    "secrets": (
        lambda row: len(row["findings"]),
        {None: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 1},
    ),
    "near copies": (
        lambda row: row["component_id"],
        {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6},
    ),
    "mix": (
        lambda row: row["size"],
        {None: 2, 1: 0, 2: 0, 3: 0, 4: 7, 5: 7, 6: 200_003},
    ),
    "copies": (lambda row: row["group_size"], {1: 2, 2: 2, 3: 1, 4: 3, 5: 3, 6: 1}),
    "threads": (
        lambda row: row["text"],
        {
            None: "no id",
            1: "",
            2: "",
            3: "",
            4: DUPLICATE_TEXT,
            5: DUPLICATE_TEXT,
            6: LONG_TEXT,
        },
    ),
    "severity": (
        lambda row: row["severity"] > 0,
        {None: 1, 1: 0, 2: 0, 3: 0, 4: 1, 5: 1, 6: 1},
    ),
    "licenses": (
        lambda row: len(row["matches"]),
        {None: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 1},
    ),
    "leaks": (lambda row: row["matched_words"], {4: 7, 5: 7}),
    "pages": (
        lambda row: row["text"],
        {
            None: "no id",
            1: "",
            2: "",
            3: "",
            4: DUPLICATE_TEXT,
            5: DUPLICATE_TEXT,
            6: LONG_TEXT,
        },
    ),
    "likelihood": (
        lambda row: row["n_known"],
        {None: 3, 1: 1, 2: 1, 3: 1, 4: 8, 5: 8, 6: 200_004},
    ),
}
DEDUPLICATING_OPERATORS = ("leaks",)
KEPT_IDS = {
    "toxicity": [1, 2, 3, 4, 4, 5, 6],
    "exact_dedup": [1, 3, 4, 6],
    "near_dedup": [1, 2, 3, 4, 6],
    "decontamination": [1, 2, 3, 4, 4, 5, 6],
    "source_mix": [4] * 6 + [5] * 3 + [6],
}


@pytest.fixture(scope="module")
def runs(spark):
    """Submit all jobs up front to run concurrently, as single-threaded query planning dominates."""

    def run_transform(transform, rows):
        docs = make_dataframe(spark.newSession(), DOCUMENTS, rows)
        return to_records(
            transform(
                docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))
            )
        )

    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, len(rows)): pool.submit(run_transform, transform, rows)
        for rows in (ROWS, [])
        for name, transform in (OPERATORS | STAGES).items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_expected_results_for_edge_case_rows(runs, name):
    extract_value, expected_by_id = EXPECTED[name]
    expected = Counter(expected_by_id.items())
    expected[4, expected_by_id[4]] += name not in DEDUPLICATING_OPERATORS
    rows = runs[name, len(ROWS)].result()
    assert Counter((row["doc_id"], extract_value(row)) for row in rows) == expected


@pytest.mark.parametrize("name", STAGES)
def test_stage_leaves_retained_rows_and_extra_columns_unchanged(runs, name):
    rows = runs[name, len(ROWS)].result()
    assert sorted(row["doc_id"] for row in rows) == KEPT_IDS[name]
    extra_columns = set(CONFLICTING_COLUMN_NAMES) - (
        {"copy"} if name == "source_mix" else set()
    )
    for row in rows:
        assert tuple(row[column] for column in DOCUMENTS.columns) in ROWS
        assert {row[column] for column in extra_columns} == {"mine"}


@pytest.mark.parametrize("name", OPERATORS | STAGES)
def test_empty_input_returns_no_rows(runs, name):
    assert runs[name, 0].result() == []
