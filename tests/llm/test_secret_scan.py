"""Test secret scanning. All credentials here are fake and grant no access."""

import hashlib
import random
import re
from dataclasses import replace

import pytest

from tallyhouse.llm import __main__ as command_line
from tallyhouse.llm import jobs
from tallyhouse.llm.secret_scan import BASE_RULES, ScanLedger, SecretRule, scan_versions
from tallyhouse.sources.files import SharedPath
from tests.llm.corpus import (
    collect_by_id,
    make_documents,
    write_sample_with_texts,
    write_corpus,
)
from tests.support import make_dataframe, to_records, to_sorted_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *"token PassWd api_key APIKEY ſecret = : ' \" AKIA ABCDEFGH 0123456789abcdef x é".split(),
    *(" ", "\n", "\U0001f600", "token=", "secret: ", "0123456789abcdef"),
]


def reference_spans(text):
    assignments = [
        m
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 8
    ]
    access_keys = [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    hex_strings = [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    matches_by_kind = {"assign": assignments, "access": access_keys, "hex": hex_strings}
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture
def ledger(spark, tmp_path):
    return ScanLedger(spark, str(tmp_path / "ledger"))


def test_report_matches_reference_regexes(at_scale, tmp_path):
    rng = random.Random(1)
    fuzzed = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(400)]
    overlapping = "token=token= abcdefghij"
    many_secrets = "token=abcdefgh " * 5000
    data_dir, texts = write_sample_with_texts(
        tmp_path, *fuzzed, *[fuzzed[0]] * 30, overlapping, many_secrets
    )
    report = collect_by_id(jobs.secret_report(at_scale, data_dir))

    assert report.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = reference_spans(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = {
            f"n_{r.kind}": sum(span[0] == r.kind for span in spans) for r in BASE_RULES
        }
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert report[doc_id] == {
            **counts,
            "base_sha256": digest,
            "spans": serialized_spans,
        }
    assert all(
        any(row[f"n_{rule.kind}"] for row in report.values()) for rule in BASE_RULES
    )


def test_reports_spans_for_known_secret_formats(spark, ledger):
    pem_boundary = "-----%s PRIVATE KEY-----"
    secrets = {
        "private_key": f"{pem_boundary % 'BEGIN RSA'}\nTUFERSBVUA==\n{pem_boundary % 'END RSA'}",
        "web_token": ".".join(["eyJ" + "x" * 10] * 2 + ["zz"]),
        "bearer": "Bearer " + "z" * 24,
        "github_token": "ghp_" + "Z" * 36,
        "slack_token": "xoxb-" + "z" * 12,
        "google_key": "AIza" + "z" * 35,
        "stripe_key": "sk_live_" + "z" * 20,
    }
    text = " é ".join([*secrets.values(), "db://someone:made-up@example.com"])
    (row,) = to_records(scan_versions(make_documents(spark, [text]), ledger))
    actual = {f["kind"]: text[f["start"] : f["end"]] for f in row["findings"]}
    assert actual == {**secrets, "url_password": "someone:made-up"}


def test_scans_only_new_blob_and_rule_version_pairs(spark, ledger):
    pin_rule = SecretRule("pin", r"pin \d{4}")
    key_rule = SecretRule("key", r"key \w+")
    history = [
        ("c1", "a.txt", "pin 12345"),
        ("c1", "b.txt", "key k"),
        ("c2", None, "pin 12345"),
    ]

    def scan(versions, rules):
        versions_df = make_dataframe(
            spark, "commit string, file string, text string", versions
        )
        findings_df = scan_versions(versions_df, ledger, ["commit", "file"], rules)
        spans = to_sorted_rows(
            findings_df.selectExpr("commit", "file", "inline(findings)")
        )
        return spans, sum(len(row["rules"]) for row in to_records(ledger.scans()))

    expected = [
        ("c1", "a.txt", "pin", 0, 8),
        ("c1", "b.txt", "key", 0, 5),
        ("c2", None, "pin", 0, 8),
    ]
    assert scan(history, [pin_rule, key_rule]) == (expected, 4)
    assert scan(history, [pin_rule, key_rule]) == (expected, 4)

    moved_and_new = [("c3", "moved.txt", "key k"), ("c3", "a.txt", "clean")]
    assert scan(moved_and_new, [pin_rule, key_rule]) == (
        [("c3", "moved.txt", "key", 0, 5)],
        6,
    )

    updated_pin_rule = replace(pin_rule, pattern=r"pin \d+")
    assert scan(history[:1], [updated_pin_rule, key_rule]) == (
        [("c1", "a.txt", "pin", 0, 9)],
        7,
    )


def test_rescans_after_failed_ledger_commit(spark, ledger, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage is gone")

    docs = make_documents(spark, ["token=abcdefgh"])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(SharedPath, "move_to", raise_storage_error)
        scan_versions(docs, ledger)
    assert ledger.scans().isEmpty()
    (row,) = to_records(scan_versions(docs, ledger))
    assert row["findings"] == [{"kind": "assign", "start": 0, "end": 14}]


def test_cli_writes_report_and_persists_ledger(spark, ledger, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    data_dir = write_corpus(tmp_path / "data", documents=[(1, "token=abcdefgh")])
    output_dir = str(tmp_path / "report")
    path_args = (
        "--data",
        data_dir,
        "--output",
        output_dir,
        "--ledger-dir",
        ledger.folder,
    )
    command_line.main(["secret_report", *path_args])
    assert to_sorted_rows(spark.read.parquet(output_dir).select("doc_id", "spans")) == [
        (1, "assign:0:14")
    ]
    assert ledger.scans().count() == 1
