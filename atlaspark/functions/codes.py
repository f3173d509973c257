"""Postal code expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The register's "not informed" code.
SENTINEL_CODE = "99999999"


def clean_code(code: Column | str) -> Column:
    """Remove every '-' and '.'; nothing is trimmed, padded or re-cased."""
    return F.translate(F.col(code) if isinstance(code, str) else code, "-.", "")


def is_well_formed(clean: Column) -> Column:
    """Exactly eight ASCII digits."""
    return F.coalesce(clean.rlike("^[0-9]{8}$"), F.lit(False))


def code_prefix(clean: Column, length: int = 4) -> Column:
    """The first ``length`` characters (shorter codes give what they have)."""
    return F.substring(clean, 1, length)
