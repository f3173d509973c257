"""Text expressions for zone names, labels and report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs and no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normalise_zone_name(name: Column) -> Column:
    """Strip Unicode white space at both ends and upper-case; null becomes 'NONE'."""
    return F.coalesce(F.upper(F.regexp_replace(name, _EDGE_SPACE, "")), F.lit("NONE"))


def is_blank(name: Column) -> Column:
    """Null, empty, or only white space."""
    return name.isNull() | (F.regexp_replace(name, r"(?U)\s+", "") == "")


def title_case(text: Column) -> Column:
    """Upper-case each letter that starts the text or follows a non-letter; lower the rest.

    ``initcap`` only starts words after spaces, so "CENTRO-NORTE" would lose
    the capital after the hyphen; runs of letters are split out instead.
    """
    runs = F.regexp_extract_all(text, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    fixed = F.transform(
        runs,
        lambda w: F.when(w.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))))
        .otherwise(w),
    )
    return F.when(text.isNull(), None).otherwise(F.array_join(fixed, ""))


def shorten(text: Column, limit: int = 12, suffix: str = "...") -> Column:
    """Keep at most ``limit`` characters, marking a cut with ``suffix``."""
    return F.when(F.length(text) > limit, F.concat(F.substring(text, 1, limit), F.lit(suffix))).otherwise(text)


def thousands(value: Column) -> Column:
    """Integer with comma thousands separators, like Python's ``{:,}``."""
    return F.format_number(value.cast("long"), 0)


def fixed_decimals(value: Column, digits: int) -> Column:
    """Fixed decimals without separators, rounding half to even on the binary value."""
    pattern = "0" if digits == 0 else "0." + "0" * digits
    return F.call_function("format_number", value.cast("double"), F.lit(pattern))
