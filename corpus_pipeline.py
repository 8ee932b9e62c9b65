"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labelled documents and the benchmark. Stages preserve all columns of the retained rows, and empty
input produces empty output. Null and blank texts are never flagged as toxic or contaminated. They
are exact duplicates of each other if they differ only in whitespace, and are excluded from the mix.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import jobs
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.exact_dedup import exact_duplicates
from tallyhouse.llm.minhash import BitMinHash
from tallyhouse.llm.mixing import repeat_documents
from tallyhouse.llm.near_dedup import near_duplicates
from tallyhouse.llm.rows import select_kept_documents, exclude_rejected
from tallyhouse.llm.tables import BENCHMARK, DOCUMENTS
from tallyhouse.workspace import ScratchSpace, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for IDs with a toxicity probability above 0.5, and rows with a null ID."""
    return exclude_rejected(
        docs, jobs.toxicity_model(spark, sf_dir).score(docs).filter("toxic")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the smallest ID. Drop null IDs."""
    return select_kept_documents(docs, exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster. Drop null IDs."""
    return select_kept_documents(
        docs, near_duplicates(docs, BitMinHash(shingle_words=5, threshold=0.8))
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for IDs that match a benchmark item, and rows with a null ID."""
    return exclude_rejected(
        docs, find_contamination(docs, BENCHMARK.read(spark, sf_dir))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents according to the mix plan, numbering repeats in ``copy``. Drop null IDs."""
    return repeat_documents(docs, jobs.plan_mix(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    *filter_stages, (last_name, last_stage) = STAGES
    with ScratchSpace() as scratch:
        for name, stage in filter_stages:
            docs = scratch.replace(stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
