"""Jobs that run each operator with production settings on the full tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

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
from tallyhouse.llm.minhash import BitMinHash
from tallyhouse.llm.mixing import assign_round_robin_weights, mix_sources, word_counts
from tallyhouse.llm.near_dedup import near_duplicates
from tallyhouse.llm.quotations import thread_messages, build_transcripts
from tallyhouse.llm.secret_scan import BASE_RULES, ScanLedger, scan_versions
from tallyhouse.llm.tables import BENCHMARK, CONVERSATIONS, DOCUMENTS, LABELS, PAGES
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tallyhouse.workspace import new_shared_path

SOURCE_WEIGHTS = (1, 2, 3)
SEVERITY_LEVELS = 3
VOCABULARY_FILE = "piece_bpe_32k.model"


def secret_report(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report secrets per document as ``kind:start:end``, with counts and a digest for the base rules.

    Runs that share a ``ledger_dir`` scan incrementally. If it is omitted, a new ledger is created.
    """

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    ledger = ScanLedger(spark, ledger_dir or new_shared_path(spark, "ledger").path)
    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_versions(DOCUMENTS.read(spark, data_dir), ledger).select(
        "doc_id",
        *[
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a 0.85 similarity threshold."""
    minhash = BitMinHash(shingle_words=3, threshold=0.85)
    return near_duplicates(DOCUMENTS.read(spark, data_dir), minhash)


def plan_mix(docs: DataFrame) -> DataFrame:
    """Plan a corpus-sized mix with round-robin source weights of 1, 2, 3 and at most three epochs.

    Very short documents provide little training context, so they are less likely to be sampled.
    """
    doc_sizes = word_counts(docs)
    weights = assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS)
    return mix_sources(
        doc_sizes, weights, share=1.0, max_epochs=3, importance=F.log1p("size")
    )


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan_mix(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate group and the ID to keep, after normalising whitespace."""
    groups = exact_duplicates(DOCUMENTS.read(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as threads in chat markup, in reply order with quoted text removed."""
    return build_transcripts(thread_messages(CONVERSATIONS.read(spark, data_dir)))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a model of severity grades 0 (clean) to 3 from binary toxicity labels."""
    labels = LABELS.read(spark, data_dir).select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return fit_toxicity(DOCUMENTS.read(spark, data_dir), labels, levels=SEVERITY_LEVELS)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's expected severity and whether it is toxic."""
    return toxicity_model(spark, data_dir).score(DOCUMENTS.read(spark, data_dir))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses. The base columns cover mentions of license family names.

    ``labels`` also includes licenses matched by their notice or full text. ``score`` is the
    fraction of the document's words that are license text.
    """

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches_col}.label")), ",")

    scanned = scan_licenses(DOCUMENTS.read(spark, data_dir))
    mentions = F.filter("matches", lambda match: match["form"] == "mention")
    return scanned.withColumn("mentions", mentions).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("bigint").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"),
        F.array_max("mentions.start").alias("last_word"),
        format_labels("mentions").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.col("coverage").alias("score"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination flag, matched item count and longest match."""
    docs = DOCUMENTS.read(spark, data_dir)
    matches = find_contamination(docs, BENCHMARK.read(spark, data_dir))
    longest_match = F.max(
        F.struct("matched_words", "share", "item_id", "first_word", "reparameterised")
    )
    doc_stats = matches.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), longest_match.alias("worst")
    )
    return (
        docs.select("doc_id")
        .join(doc_stats, "doc_id", "left")
        .select(
            "doc_id", F.isnotnull("worst").alias("contaminated"), "n_items", "worst.*"
        )
        .fillna({"n_items": 0, "matched_words": 0, "share": 0.0})
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on a sample of the same pages."""
    pages = PAGES.read(spark, data_dir)
    texts = extract_main_text(pages, fit_extractor(generate_training_pages(pages)))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def likelihood_report(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Report each document's log10 probability, holding out a seventh of documents from training.

    The vocabulary is a SentencePiece model, loaded from ``TOKENIZER_DIR`` by default.
    """
    model_file = vocabulary_file or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = DOCUMENTS.read(spark, data_dir)
    model = fit_language_model(
        docs.filter(~is_held_out), Vocabulary.from_sentencepiece(model_file)
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
