"""Declared schemas of every input table. Jobs never infer types from the data."""

from __future__ import annotations

from pyspark.sql import types as T

REF = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
PARENT = T.StructType([T.StructField("id", T.LongType())])

QUOTES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

DIVIDENDS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("ex_time", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
])

SECURITIES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("currency", T.StringType()),
])

LOTS = T.StructType([
    T.StructField("lot_date", T.DateType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("shares", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("portfolio_name", T.StringType()),
])

LEDGER = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("cost", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("profitloss", T.LongType()),
    T.StructField("fte", T.IntegerType()),
    T.StructField("billable", T.IntegerType()),
    T.StructField("nonbillable", T.IntegerType()),
    T.StructField("away", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
])

REVENUE_TARGETS = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("target", T.LongType()),
])

EMPLOYEES = T.StructType([
    T.StructField("employee_id", T.LongType()),
    T.StructField("employee_name", T.StringType()),
    T.StructField("manager_id", T.LongType()),
    T.StructField("salary", T.IntegerType()),
    T.StructField("department", T.StringType()),
])

TRACKER_PROJECTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("identifier", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("parent", PARENT),
])

TRACKER_STATUSES = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

TRACKER_FIELDS = T.StructType([
    T.StructField("field_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("possible_values", T.ArrayType(T.StructType([
        T.StructField("value", T.StringType()),
        T.StructField("label", T.StringType()),
    ]))),
])

JOURNAL_DETAIL = T.StructType([
    T.StructField("property", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("old_value", T.StringType()),
    T.StructField("new_value", T.StringType()),
])

JOURNAL = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user", REF),
    T.StructField("created_on", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("details", T.ArrayType(JOURNAL_DETAIL)),
])

TRACKER_ISSUES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("subject", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("parent", PARENT),
    T.StructField("project", REF),
    T.StructField("tracker", REF),
    T.StructField("status", REF),
    T.StructField("priority", REF),
    T.StructField("author", REF),
    T.StructField("assigned_to", REF),
    T.StructField("category", REF),
    T.StructField("fixed_version", REF),
    T.StructField("start_date", T.StringType()),
    T.StructField("due_date", T.StringType()),
    T.StructField("created_on", T.StringType()),
    T.StructField("updated_on", T.StringType()),
    T.StructField("closed_on", T.StringType()),
    T.StructField("estimated_hours", T.DoubleType()),
    T.StructField("spent_hours", T.DoubleType()),
    T.StructField("done_ratio", T.IntegerType()),
    T.StructField("custom_fields", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
    T.StructField("journals", T.ArrayType(JOURNAL)),
])

IMPORT_ROWS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("xid", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("assignee", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("due_date", T.StringType()),
    T.StructField("estimated_hours", T.StringType()),
])

IMPORT_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.StringType()),
])

TABLES = {
    "import_files": IMPORT_FILES,
    "quotes": QUOTES,
    "dividends": DIVIDENDS,
    "securities": SECURITIES,
    "lots": LOTS,
    "ledger": LEDGER,
    "revenue_targets": REVENUE_TARGETS,
    "employees": EMPLOYEES,
    "tracker_projects": TRACKER_PROJECTS,
    "tracker_statuses": TRACKER_STATUSES,
    "tracker_fields": TRACKER_FIELDS,
    "tracker_issues": TRACKER_ISSUES,
    "import_rows": IMPORT_ROWS,
}
