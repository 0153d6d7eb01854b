"""Masking of clear-text secrets in SQL text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quoted values after these assignments are secrets (case-sensitive).
SECRET_ASSIGNMENTS = ("PASSWORD='", "SOURCE_PASSWORD='")

# SOURCE_PASSWORD=' ends in PASSWORD=', so one pattern covers both.
_SECRET_VALUE = r"(PASSWORD=')[^']*"


def redact_sql_text(col: Column) -> Column:
    """Replaces each quoted value after ``PASSWORD='`` by ``***`` (idempotent)."""
    return F.regexp_replace(col, _SECRET_VALUE, "$1***")
