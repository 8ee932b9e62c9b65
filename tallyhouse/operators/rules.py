"""Event data contracts: a fixed schema and an ordered list of validation rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.events import AMOUNT_LIMIT, PAYMENT_STATUSES, SCHEMA_VERSION, EventKind
from tallyhouse.functions.payloads import FIELD_TYPES
from tallyhouse.functions.predicates import has_text


@dataclass(frozen=True, eq=False)
class Rule:
    """A validation rule that rejects a record with ``reason`` when ``holds`` is false or null.

    ``holds`` can be any expression over the record's fields, including a pandas UDF. A rule on a
    field's value can set ``presumes`` to a precondition that the field is present, so that reports
    attribute a missing field to another rule.
    """

    reason: str
    holds: Column
    presumes: Column | None = None

    @property
    def is_broken(self) -> Column:
        return ~self.holds.eqNullSafe(True)

    @property
    def is_own_fault(self) -> Column:
        return (
            self.is_broken if self.presumes is None else self.presumes & self.is_broken
        )


@dataclass(frozen=True, eq=False)
class Contract:
    """A payload schema (field names and SQL types) and its validation rules.

    A missing field or a JSON type mismatch yields null, except that string fields accept any value
    as text. For a timestamp field ``t``, rules can also reference the original value as ``t_text``.
    """

    fields: Mapping[str, str]
    rules: Sequence[Rule]

    def __post_init__(self) -> None:
        for name, field_type in self.fields.items():
            if field_type not in FIELD_TYPES:
                raise ValueError(
                    f"{name} has type {field_type}; expected one of {FIELD_TYPES}"
                )


def first_failure_reason(rules: Sequence[Rule]) -> Column:
    """Return the reason for the first failed rule, or null if all rules pass."""
    reason = F.when(F.lit(False), "")
    for rule in rules:
        reason = reason.when(rule.is_broken, rule.reason)
    return reason


def _is_present(name: str, field_type: str) -> Column:
    if field_type == "double":
        return F.col(name) != 0
    return has_text(f"{name}_text" if field_type == "timestamp" else name)


def event_contract(
    kind: EventKind, versions: Sequence[int] = (SCHEMA_VERSION,)
) -> Contract:
    """Build the consumer contract for order or payment messages.

    A payload that is not a JSON object has no schema version, so it fails the first rule. An
    amount of zero is treated as missing.
    """
    presence_checks = {
        name: _is_present(name, sql_type) for name, sql_type in kind.fields.items()
    }
    rules = [
        Rule("unsupported schema version", F.col("schema_version").isin(*versions)),
        *[
            Rule(f"missing {name}", is_present)
            for name, is_present in presence_checks.items()
        ],
        Rule("amount must be positive", F.col("amount") > 0, presence_checks["amount"]),
        Rule(
            "invalid event_time",
            F.isnotnull("event_time"),
            presence_checks["event_time"],
        ),
    ]
    if "status" in kind.fields:
        is_valid_status = F.col("status").isin(*PAYMENT_STATUSES)
        rules.append(
            Rule("invalid payment status", is_valid_status, presence_checks["status"])
        )
    # Spark treats NaN as greater than any number, so this is the rule that rejects NaN amounts.
    rules.append(
        Rule(
            "amount out of range",
            F.col("amount") < AMOUNT_LIMIT,
            presence_checks["amount"],
        )
    )
    return Contract({"schema_version": "int", **kind.fields}, rules)
