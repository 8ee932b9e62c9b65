"""Helpers for building small test corpora and loading the sample corpus."""

import os
import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import tables
from tests.support import make_arrow_table, make_dataframe, to_records

CORPUS_TABLES = (
    tables.DOCUMENTS,
    tables.LABELS,
    tables.BENCHMARK,
    tables.PAGES,
    tables.CONVERSATIONS,
)

# Synthetic edge cases: blank or tiny texts, unusual whitespace, non-ASCII and a very long word.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "a",
    "A\x0b\x0cb",
    "nul\0 and no-break space",
    "ÉTÉ été İ ß \U0001f600 漢字",
    "x" * 3000,
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sample_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def random_words(seed: int, count: int) -> list[str]:
    """Generate random seven-letter words. Duplicates are unlikely."""
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition DataFrame of the texts, with ``doc_id`` starting at 0."""
    return make_dataframe(
        spark, "doc_id bigint, text string", enumerate(texts)
    ).repartition(3)


def write_corpus(data_dir: Path, **rows_by_table: Sequence[dict | tuple]) -> str:
    """Write each table as three Parquet files and return the directory. Omitted tables are empty."""
    for spec in CORPUS_TABLES:
        path = Path(spec.path(str(data_dir)))
        path.mkdir(parents=True)
        for part in range(3):
            rows = rows_by_table.get(spec.name, [])[part::3]
            pq.write_table(make_arrow_table(spec, rows), path / f"part-{part}.parquet")
    return str(data_dir)


def write_sample_with_texts(
    data_dir: Path, *texts: str | None
) -> tuple[str, dict[int, str | None]]:
    """Write a corpus combining the smallest sample, ``EDGE_CASE_TEXTS`` and ``texts``.

    Return the data directory and a mapping from document ID to text.
    """
    sample_texts = pq.read_table(tables.DOCUMENTS.path(sample_dir("sf0.001")))[
        "text"
    ].to_pylist()
    texts_by_id = dict(enumerate([*sample_texts, *EDGE_CASE_TEXTS, *texts]))
    return write_corpus(data_dir, documents=list(texts_by_id.items())), texts_by_id


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = to_records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row.pop(key): row for row in rows}
