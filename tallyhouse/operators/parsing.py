"""Parse raw messages into typed events and rejected records. Supports batch and streaming."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.events import SCHEMA_VERSION, EventKind
from tallyhouse.functions import payloads
from tallyhouse.functions.times import parse_iso_time
from tallyhouse.operators.rules import Contract, event_contract, first_failure_reason


@dataclass(frozen=True)
class ValidationResult:
    """Validated rows with ``raw_payload``, parsed fields and ``error_reason`` (null if valid)."""

    rows: DataFrame
    contract: Contract

    @property
    def accepted(self) -> DataFrame:
        """The valid rows, as typed events."""
        valid_df = self.rows.filter(F.isnull("error_reason"))
        return valid_df.drop("raw_payload", "error_reason", *self._aids)

    @property
    def rejects(self) -> DataFrame:
        """The invalid rows, with their raw payload and the reason for the first failed rule."""
        invalid_df = self.rows.filter(F.isnotnull("error_reason"))
        sanitized_df = invalid_df.withColumn(
            "raw_payload", F.make_valid_utf8("raw_payload")
        )
        return sanitized_df.drop(*self.contract.fields, *self._aids)

    @property
    def verdicts(self) -> DataFrame:
        """All rows in a single pass, with the parsed fields set to null for rejected rows."""
        is_valid = F.isnull("error_reason")
        fields = {
            name: F.when(is_valid, F.col(f"`{name}`")) for name in self.contract.fields
        }
        return self.rows.withColumns(fields).drop("raw_payload", *self._aids)

    @property
    def compact(self) -> DataFrame:
        """All rows, pruned to the data required by ``accepted`` and ``rejects``."""
        payload = F.when(F.isnotnull("error_reason"), F.col("raw_payload"))
        return self.rows.withColumn("raw_payload", payload).drop(*self._aids)

    @property
    def _aids(self) -> list[str]:
        """Helper columns used only by validation rules and validation reports."""
        timestamp_fields = [
            name
            for name, sql_type in self.contract.fields.items()
            if sql_type == "timestamp"
        ]
        return ["is_object", *(f"{name}_text" for name in timestamp_fields)]


def with_json_fields(
    df: DataFrame,
    parsed: Column,
    extract_fields: Callable[..., Mapping[str, Column]],
    **shared_exprs: Callable[[Column], Column],
) -> DataFrame:
    """Add the columns that ``extract_fields`` reads from a JSON object, parsing each row once.

    ``shared_exprs`` build intermediate values used by several fields. They are derived from the
    object first and passed to ``extract_fields`` as keyword arguments.

    Catalyst inlines an expression into every filter that uses it, which would reparse the payload
    for each rule. It cannot inline through a generator, so a single-row generator acts as an
    optimization barrier. The columns are computed beforehand: computing them inside the generator
    would make its generated method too long for the JVM to compile, and the stage twice as slow.
    """
    record = F.col("_object")
    fields = extract_fields(
        record, **{name: F.col(f"_{name}") for name in shared_exprs}
    )
    extracted_df = (
        df.withColumn("_parsed", parsed)
        .withColumn("_object", payloads.valid_object_or_null(F.col("_parsed")))
        .withColumns(
            {f"_{name}": derive(record) for name, derive in shared_exprs.items()}
        )
        .withColumns(dict(fields))
    )
    fields_struct = F.struct(*[F.col(f"`{name}`") for name in fields])
    return extracted_df.select(*df.columns, F.inline_outer(F.array(fields_struct)))


def _extract_raw_payload(messages: DataFrame) -> DataFrame:
    return (
        messages.withColumn("raw_payload", F.col("msg_value").cast("string"))
        .withColumnRenamed("topic", "source_topic")
        .drop("msg_key", "msg_value")
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Extract ``source_topic`` and ``raw_payload``, replacing invalid UTF-8 with U+FFFD."""
    return _extract_raw_payload(messages).withColumn(
        "raw_payload", F.make_valid_utf8("raw_payload")
    )


def validate_payloads(df: DataFrame, contract: Contract) -> ValidationResult:
    """Parse and validate the JSON in ``raw_payload``. Malformed payloads never fail the job."""
    conflicting_columns = {*df.columns, "error_reason", "is_object"} & set(
        contract.fields
    )
    if conflicting_columns:
        raise ValueError(
            f"payload fields clash with existing columns: {sorted(conflicting_columns)}"
        )

    def mark_payload_numbers(record: Column) -> Column:
        string_fields = [
            name
            for name, field_type in contract.fields.items()
            if field_type == "string"
        ]
        return payloads.mark_numbers(F.col("raw_payload"), record, string_fields)

    def extract_typed_fields(record: Column, marked: Column) -> dict[str, Column]:
        fields = {"is_object": record.isNotNull()}
        for name, field_type in contract.fields.items():
            if field_type == "string":
                fields[name] = payloads.get_verbatim_field(record, marked, name)
            elif field_type == "timestamp":
                fields[name] = parse_iso_time(record[name])
                fields[f"{name}_text"] = record[name]
            else:
                fields[name] = payloads.cast_variant_strict(record[name], field_type)
        return fields

    wire_types = {
        name: payloads.wire_type(field_type)
        for name, field_type in contract.fields.items()
    }
    parsed = payloads.parse_object(F.col("raw_payload"), wire_types)
    typed_df = with_json_fields(
        df, parsed, extract_typed_fields, marked=mark_payload_numbers
    )
    return ValidationResult(
        typed_df.withColumn("error_reason", first_failure_reason(contract.rules)),
        contract,
    )


def validate_messages(messages: DataFrame, contract: Contract) -> ValidationResult:
    """Validate messages against a contract, preserving their topic position metadata."""
    return validate_payloads(_extract_raw_payload(messages), contract)


def validate_events(
    messages: DataFrame, kind: EventKind, versions: Sequence[int] = (SCHEMA_VERSION,)
) -> ValidationResult:
    """Validate order or payment messages. The payload schema depends only on the topic."""
    return validate_messages(messages, event_contract(kind, versions))


def union_event_kinds(dfs_by_kind: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Tag each DataFrame with its ``event_type`` and union them by name, keeping duplicates."""
    tagged_dfs = [
        df.withColumn("event_type", F.lit(kind.name))
        for kind, df in dfs_by_kind.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
