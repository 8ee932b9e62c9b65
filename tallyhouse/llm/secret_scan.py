"""Incremental secret scanning over every version of every text, backed by a scan ledger.

Texts are content-addressed as blobs by their SHA-256 hash. The ledger records which rule versions
have been applied to each blob and the offsets of their matches. It never stores the secrets
themselves. Only built-in Spark functions are used.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.rows import join_by_id, text_or_empty
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources.files import UniquePath, SharedPath, empty_dataframe
from tallyhouse.workspace import ScratchSpace, materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    ``pattern`` must never match the empty string. Matches that fail the ``accept`` regex are
    discarded but still consume their text. ``marker`` is a literal substring required for any
    match; it acts as a prefilter so that most texts skip the regex.
    """

    kind: str
    pattern: str
    accept: str = ""
    marker: str = ""

    @property
    def version(self) -> str:
        """A hash of the rule's fields, so any change to the rule triggers a rescan of all blobs."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Generic secret patterns: credential assignments, access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        accept=r"""^[^:=]*[:=]\x20*["']?[^\x20"']{8}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", marker="AKIA"),
    SecretRule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)

# Secrets in publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        marker="PRIVATE KEY",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]++", marker=".eyJ"
    ),
    SecretRule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", marker="://"),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{20,}+=*", marker="Bearer "),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}", marker="_"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", marker="xox"),
    SecretRule("google_key", r"\bAIza[\w-]{35}", marker="AIza"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}", marker="_live_"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


@dataclass(frozen=True)
class ScanLedger:
    """A directory of completed scans, each committed by one rename so failed scans are ignored."""

    spark: SparkSession
    folder: str

    def scans(self) -> DataFrame:
        """Return one row per ``blob`` and scan, with the versions of the ``rules`` applied."""
        return self._read("scans", "blob binary, rules array<string>")

    def findings(self) -> DataFrame:
        return self._read(
            "findings", "blob binary, rule string, start bigint, end bigint"
        )

    def record(self, scans: DataFrame, findings: DataFrame) -> None:
        staging_dir = UniquePath(self.spark, self.folder, "draft")
        findings.write.parquet(f"{staging_dir.path}/findings")
        scans.write.parquet(f"{staging_dir.path}/scans")
        staging_dir.move_to(
            f"{self.folder}/{staging_dir.name.replace('draft', 'scan')}"
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        names = SharedPath(self.spark, self.folder).children()
        paths = [
            f"{self.folder}/{name}/{table}"
            for name in names
            if name.startswith("scan-")
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)


def scan_versions(
    versions: DataFrame,
    ledger: ScanLedger,
    path_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Scan for secrets, returning each row's ``path_cols``, hex ``blob`` hash and ``findings``.

    ``path_cols`` locate a version, for example by repository, commit and file. Only (blob, rule)
    pairs missing from the ledger are scanned, reading each blob from one of its paths. A finding
    has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Findings are sorted by
    start, then end, then rule order.

    Null text is treated as empty and has no findings. Rows with null paths and duplicate rows are
    handled normally, with one result each. Empty input gives empty output.
    """
    text = text_or_empty()
    hashed_versions = versions.select(
        F.struct(*path_cols).alias("path"),
        F.xxhash64(*path_cols, text).alias("carrier"),
        F.unhex(F.sha2(text, 256)).alias("blob"),
        text,
    )
    paths = materialize(hashed_versions.drop("text"), "paths")
    with ScratchSpace() as scratch:
        pending = scratch.store(
            _find_pending_rules(paths, ledger.scans(), rules), "due"
        )
        if not pending.filter(F.size("rules") > 0).isEmpty():
            texts = _with_pending_rules(hashed_versions.drop("path"), pending).filter(
                F.size("rules") > 0
            )
            matches = F.array_compact(F.array(*map(_match_rule, rules))).alias(
                "matches"
            )
            scanned = scratch.store(texts.select("blob", "rules", matches), "scanned")
            ledger.record(
                scanned.select("blob", "rules"), _compute_match_offsets(scanned)
            )

    findings_by_blob = materialize(
        _group_findings_by_blob(ledger.findings(), rules), "findings"
    )
    return skew_join(paths, findings_by_blob, ["blob"], ["carrier"], "left").select(
        "path.*",
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("findings", F.array()).alias("findings"),
    )


def _find_pending_rules(
    paths: DataFrame, scans: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the ``rules`` to apply for each ``carrier`` (the hash of a row's path and text).

    One carrier per blob is assigned the rules not yet applied; the others get an empty array.
    """
    applied = scans.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    missing = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
    )
    representatives = (
        paths.groupBy("blob")
        .agg(F.min("carrier").alias("carrier"))
        .join(applied, "blob", "left")
        .select("carrier", missing.alias("rules"))
    )
    pending = (
        paths.select("carrier").distinct().join(representatives, "carrier", "left")
    )
    return pending.withColumn("rules", F.coalesce("rules", F.array()))


def _with_pending_rules(texts: DataFrame, pending: DataFrame) -> DataFrame:
    """Add each text's pending ``rules``, defaulting to the most common rule set.

    Only the exceptions are joined, which usually avoids shuffling the text. Most texts need all
    rules on the first scan, none on later scans, and a single rule after that rule changes.
    """
    most_common = (
        pending.groupBy("rules").count().orderBy(F.desc("count")).first()["rules"]
    )
    fallback_rules = F.lit(most_common).cast("array<string>")
    joined = join_by_id(
        texts, pending.filter(F.col("rules") != fallback_rules), "left", on="carrier"
    )
    return joined.withColumn("rules", F.coalesce("rules", fallback_rules))


def _match_rule(rule: SecretRule) -> Column:
    """Encode a rule's matches as ``steps`` of gap and match lengths.

    Evaluates to null if the rule is not pending or has no matches.
    """

    def build_step(gap: Column, match: Column) -> Column:
        return F.struct(
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            match.rlike(rule.accept).alias("accepted"),
        )

    text = F.col("text")
    should_scan = F.array_contains("rules", rule.version) & text.contains(rule.marker)
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    steps = F.zip_with(F.split(text, rule.pattern), matches, build_step).alias("steps")
    result = F.struct(F.lit(rule.version).alias("rule"), steps)
    return F.when(should_scan & text.rlike(rule.pattern), result)


def _compute_match_offsets(scanned: DataFrame) -> DataFrame:
    """Compute match offsets with a windowed running sum, which is linear in the match count."""
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("blob", "rule").orderBy("number")
    )
    return (
        scanned.select("blob", F.inline("matches"))
        .select("blob", "rule", F.posexplode("steps").alias("number", "step"))
        .select("blob", "rule", "number", "step.*")
        .distinct()
        .withColumn("end", end)
        .filter("accepted")
        .select("blob", "rule", (F.col("end") - F.col("length")).alias("start"), "end")
    )


def _group_findings_by_blob(
    findings: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Collect each blob's sorted findings, keeping only those from the current rule versions."""
    rank = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule")
    ).cast("int")
    kinds = F.lit([rule.kind for rule in rules])

    def to_finding(span: Column) -> Column:
        kind = F.element_at(kinds, span["rank"]).alias("kind")
        return F.struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    spans = F.sort_array(F.collect_set(F.struct("start", "end", rank.alias("rank"))))
    return (
        findings.filter(rank > 0)
        .groupBy("blob")
        .agg(F.transform(spans, to_finding).alias("findings"))
    )
