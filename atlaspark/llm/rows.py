"""Numbered copies of input tables, so that later steps can name single rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atlaspark.operators.joins import sized_lookup
from atlaspark.session import cut_lineage


def number_rows(df: DataFrame) -> DataFrame:
    """Write ``df`` with a unique ``row_tag`` for each row; its own columns stay apart, in ``row``.

    A number made while a plan runs can change when the plan runs again after
    a lost executor; a written one cannot.  Inside the struct ``row``, columns
    of any name are safe from clashes with those that an operator adds.
    """
    own = F.struct(*[F.col(f"`{name}`") for name in df.columns])
    return cut_lineage(df.select(F.monotonically_increasing_id().alias("row_tag"), own.alias("row")), "rows")


def texts(rows: DataFrame) -> DataFrame:
    """row_tag, doc_id and text (null as empty) of numbered documents."""
    return rows.select("row_tag", F.col("row.doc_id").cast("long").alias("doc_id"),
                       F.coalesce("row.text", F.lit("")).alias("text"))


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The original columns of the numbered rows whose ``row_tag`` is not in ``dropped``."""
    return rows.join(sized_lookup(dropped.select("row_tag")), "row_tag", "left_anti").select("row.*")
