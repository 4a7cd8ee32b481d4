"""Declared tables: raw export schemas, curated column orders, defaults and rules.

Each fact exists in one place: the raw schemas drive reading, the curated
schemas drive casting and the extracts, and the declared constraints drive
the constraint audit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType, DataType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType)

_TYPES: dict[str, DataType] = {
    "string": StringType(), "boolean": BooleanType(), "int": IntegerType(),
    "bigint": LongType(), "double": DoubleType(), "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(columns: str) -> StructType:
    """A nullable schema from ``"name type, name type, ..."`` with the simple types above."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


# Value lists of the domain, in their documented order.
SEVERITIES = ("Low", "Medium", "High", "Critical")
STATUSES = ("Open", "In Progress", "Escalated", "Resolved", "Closed")
OPEN_STATUSES = ("Open", "In Progress", "Escalated")
RESOLVED_STATUSES = ("Resolved", "Closed")
RESULTS = ("Pass", "Fail")
RUN_STATUSES = ("Success", "Failed")
DEPARTMENTS = ("Risk", "Legal", "Operations", "Finance", "Compliance", "Technology", "HR")
POLICY_AREAS = ("Data Privacy", "Financial Controls", "Vendor Management", "Access Control",
                "Reporting Standards", "AML", "KYC")
HIGH_SEVERITIES = ("High", "Critical")
# Severity weights used by the risk index: Low 1, Medium 2, High 3, Critical 4.
SEVERITY_SCORES = {"Low": 1, "Medium": 2, "High": 3, "Critical": 4}

DATE_FORMAT = "yyyy-MM-dd"

RAW_INCIDENTS = _schema(
    "incident_id string, created_date string, sla_deadline string, resolved_date string, "
    "incident_type string, severity string, status string, department string, region string, "
    "assigned_to string, escalated boolean, repeat_incident boolean, "
    "estimated_cost_usd double, description string")

RAW_COMPLIANCE_CHECKS = _schema(
    "check_id string, check_date string, department string, policy_area string, "
    "result string, score double, auditor string, findings_count int, repeat_finding boolean")

RAW_PIPELINE_RUNS = _schema(
    "run_id string, run_date string, pipeline_name string, status string, "
    "records_processed bigint, duration_seconds double, error_message string")

INCIDENT_EXPORTS = _schema(
    "export_seq bigint, exported_at timestamp_ntz, incident_id string, created_date string, "
    "department string, severity string, status string, resolved_date string, "
    "estimated_cost_usd double")

POLICY_WEIGHTS = _schema("policy_area string, weight double")

CURATED_INCIDENTS = _schema(
    "incident_id string, created_date date, sla_deadline date, resolved_date date, "
    "incident_type string, severity string, status string, department string, region string, "
    "assigned_to string, escalated int, repeat_incident int, estimated_cost_usd double, "
    "description string, ingested_at timestamp_ntz, sla_breached int, days_to_resolve int, "
    "is_open int, month string, quarter string, severity_score int")

CURATED_COMPLIANCE_CHECKS = _schema(
    "check_id string, check_date date, department string, policy_area string, result string, "
    "score double, auditor string, findings_count int, repeat_finding int, "
    "ingested_at timestamp_ntz, month string, passed int, normalized_score double")

CURATED_PIPELINE_RUNS = _schema(
    "run_id string, run_date date, pipeline_name string, status string, "
    "records_processed bigint, duration_seconds double, error_message string, "
    "ingested_at timestamp_ntz, month string, success int")


@dataclass(frozen=True)
class Source:
    """One raw export and the staging and curated tables made from it.

    ``defaults`` are the declared column defaults: they fill a column the
    export does not have at all, never a null value in a column it has.
    """

    source: str
    staging: str
    curated: str
    raw_schema: StructType
    curated_schema: StructType
    defaults: dict[str, object] = field(default_factory=dict)


SOURCES = (
    Source("incidents", "raw_incidents", "incidents", RAW_INCIDENTS, CURATED_INCIDENTS,
           {"escalated": False, "repeat_incident": False}),
    Source("compliance_checks", "raw_compliance", "compliance_checks",
           RAW_COMPLIANCE_CHECKS, CURATED_COMPLIANCE_CHECKS,
           {"findings_count": 0, "repeat_finding": False}),
    Source("pipeline_runs", "raw_pipeline_runs", "pipeline_runs",
           RAW_PIPELINE_RUNS, CURATED_PIPELINE_RUNS, {"records_processed": 0}),
)
SOURCE_BY_NAME = {s.source: s for s in SOURCES}


@dataclass(frozen=True)
class DeclaredRules:
    """Primary key, NOT NULL columns and CHECK rules declared for a curated table."""

    table: str
    primary_key: str
    not_null: tuple[str, ...]
    accepted: dict[str, tuple[str, ...]] = field(default_factory=dict)
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)


DECLARED_RULES = (
    DeclaredRules("incidents", "incident_id",
                  ("created_date", "sla_deadline", "incident_type", "severity", "status",
                   "department"),
                  accepted={"severity": SEVERITIES, "status": STATUSES}),
    DeclaredRules("compliance_checks", "check_id",
                  ("check_date", "department", "policy_area", "result"),
                  accepted={"result": RESULTS}, ranges={"score": (0.0, 100.0)}),
    DeclaredRules("pipeline_runs", "run_id", ("run_date", "pipeline_name", "status"),
                  accepted={"status": RUN_STATUSES}),
)
