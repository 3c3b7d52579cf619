"""Run reports: stored audit documents joined with stored model analyses.

Audits and model responses are stored JSON text.  Both are parsed with strict
typing, reduced to the latest version per key with a rank-1 window, and joined
on the run id.  Malformed documents are flagged with a status, never raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.functions.json import parse_json_or_null, is_json_object, json_double, json_long, json_string
from silverline.operators.audit import COUNT_COLUMNS
from silverline.schemas import ANALYSIS_FIELDS
from silverline.sinks.files import document_location

# Priorities an analysis may give.
PRIORITIES = ("Low", "Medium", "High")
AUDIT_FIELDS = ("pipeline_run_id", *COUNT_COLUMNS, "dq_score", "top_rejection_reason")


def latest_by(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") == 1).drop("_pos")


def parse_audit_document(body: Column) -> list[Column]:
    """Typed audit fields of a JSON body (counts integers, score a number)."""
    v = parse_json_or_null(body)
    return [
        json_string(v, "pipeline_run_id").alias("pipeline_run_id"),
        *[json_long(v, c).alias(c) for c in COUNT_COLUMNS],
        json_double(v, "dq_score").alias("dq_score"),
        json_string(v, "top_rejection_reason").alias("top_rejection_reason"),
        json_string(v, "load_date").alias("load_date"),
        is_json_object(v).alias("_is_object"),
    ]


def read_audits(docs: DataFrame, run_id: str | None = None) -> DataFrame:
    """The latest version of every stored audit document that names a run.

    Per ``doc_key`` the latest by ``written_at`` then largest ``version_id``;
    documents whose latest body is not a JSON object with a string run id give
    no row.
    """
    latest = latest_by(docs, ["doc_key"], [F.col("written_at").desc_nulls_last(),
                                         F.col("version_id").desc_nulls_last()])
    parsed = latest.select("doc_key", "written_at", "version_id", *parse_audit_document(F.col("body")))
    out = parsed.filter(F.col("_is_object") & F.col("pipeline_run_id").isNotNull()).drop("_is_object")
    if run_id is not None:
        out = out.filter(F.col("pipeline_run_id") == F.lit(run_id))
    return out


def latest_audit_per_run(audits: DataFrame) -> DataFrame:
    """One audit per run: the latest written when several documents name it."""
    return latest_by(audits, ["pipeline_run_id"], [F.col("written_at").desc_nulls_last(),
                                                 F.col("version_id").desc_nulls_last()])


def audit_versions(docs: DataFrame) -> DataFrame:
    """Every stored version whose body is a JSON object with a string run id."""
    parsed = docs.select("doc_key", "version_id", "written_at", *parse_audit_document(F.col("body")))
    return parsed.filter(F.col("_is_object") & F.col("pipeline_run_id").isNotNull()).drop("_is_object")


def _shown(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("null"))


# Instructions of the analysis prompt; the audit fields are filled in per run.
PROMPT_TEMPLATE = (
    "You are a data quality analyst reviewing one run of an order ETL pipeline.\n"
    "Audit of the run:\n"
    "- pipeline_run_id: %s\n"
    "- raw_orders_count: %s\n"
    "- valid_orders_count: %s\n"
    "- rejected_orders_count: %s\n"
    "- duplicate_orders_count: %s\n"
    "- dq_score: %s\n"
    "- top_rejection_reason: %s\n"
    "Reply with only a JSON object with the string fields summary, root_cause, "
    "business_impact, recommendation and priority, where priority is one of "
    "Low, Medium or High."
)


def analysis_prompts(audits: DataFrame, template: str = PROMPT_TEMPLATE) -> DataFrame:
    """A prompt per stored audit asking for a five-field JSON analysis."""
    prompt = F.format_string(template, *[_shown(c) for c in AUDIT_FIELDS])
    return audits.select("doc_key", "pipeline_run_id", prompt.alias("prompt"))


def parse_analyses(responses: DataFrame) -> DataFrame:
    """The five analysis fields of each stored model response, with a parse status.

    BAD_RESPONSE: not a JSON object with a non-empty content array whose first
    element has a string text.  BAD_ANALYSIS: that text, trimmed, is not a JSON
    object.  OK otherwise; fields are read as text, missing ones NULL.
    """
    v = parse_json_or_null(F.col("response"))
    text = F.when(is_json_object(v), json_string(
        F.try_variant_get(v, "$.content[0]", "variant"), "text"))
    parsed = responses.withColumn("_text", text).withColumn(
        "_analysis", parse_json_or_null(F.regexp_replace(F.col("_text"), r"^\s+|\s+$", "")))
    ok = is_json_object(F.col("_analysis"))
    status = (F.when(F.col("_text").isNull(), F.lit("BAD_RESPONSE"))
              .when(~ok, F.lit("BAD_ANALYSIS")).otherwise(F.lit("OK")))
    fields = [F.when(ok, F.try_variant_get(F.col("_analysis"), f"$.{f}", "string")).alias(f)
              for f in ANALYSIS_FIELDS]
    out = parsed.select("request_id", "pipeline_run_id", "received_at", *fields,
                        status.alias("parse_status"))
    return out.withColumn("priority_valid", F.coalesce(
        (F.col("parse_status") == "OK") & F.col("priority").isin(*PRIORITIES), F.lit(False)))


def latest_analysis_per_run(analyses: DataFrame) -> DataFrame:
    """Each run's latest response by received_at, then request id."""
    return latest_by(analyses, ["pipeline_run_id"], [F.col("received_at").desc_nulls_last(),
                                                   F.col("request_id").desc_nulls_last()])


def run_reports(audits: DataFrame, analyses: DataFrame) -> DataFrame:
    """One report per audited run: its audit plus its latest analysis when it parses."""
    return with_analyses(latest_audit_per_run(audits), analyses)


def with_analyses(audits: DataFrame, analyses: DataFrame) -> DataFrame:
    """The report of every audit, of which a run has one."""
    audit = audits.select(*AUDIT_FIELDS)
    latest = latest_analysis_per_run(analyses).select(
        "pipeline_run_id", "parse_status", *[F.col(f).alias(f"_a_{f}") for f in ANALYSIS_FIELDS])
    joined = audit.join(latest, "pipeline_run_id", "left")
    ok = F.col("parse_status") == "OK"
    status = (F.when(F.col("parse_status").isNull(), F.lit("NO_RESPONSE"))
              .when(ok, F.lit("OK")).otherwise(F.lit("BAD_RESPONSE")))
    return joined.select(
        "pipeline_run_id", "dq_score", *COUNT_COLUMNS, "top_rejection_reason",
        *[F.when(ok, F.col(f"_a_{f}")).alias(f) for f in ANALYSIS_FIELDS],
        status.alias("report_status"))


def run_report_short(reports: DataFrame, base: str) -> DataFrame:
    """Run id, report location, recommendation and priority of each report."""
    return reports.select("pipeline_run_id",
                          document_location(base, F.col("pipeline_run_id")).alias("report_location"),
                          "recommendation", "priority")
