"""Parse stored replies of the postal directory and of the address geocoder.

Replies are stored as text; parsing never fails the job: a body that is
not the expected JSON simply yields nulls and an unusable flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys of a directory reply that make up a street address, in address order.
DIRECTORY_FIELDS = [("street", "logradouro"), ("neighbourhood", "bairro"),
                    ("city", "localidade"), ("state", "uf")]
ERROR_KEY = "erro"


def one_per_key(parsed: DataFrame) -> DataFrame:
    """Stored replies of one key are identical copies, so ``distinct`` keeps one per key.

    It runs on the parsed columns, never on the raw bodies: each reply is
    parsed where it is read, and only the small parsed row is hashed,
    combined map-side and shuffled.
    """
    return parsed.distinct()


def street_address(*parts: Column) -> Column:
    """Non-null, non-empty parts joined by ', '.  ``concat_ws`` alone keeps empty strings."""
    return F.concat_ws(", ", *[F.nullif(p, F.lit("")) for p in parts])


def parse_directory_replies(postal_replies: DataFrame) -> DataFrame:
    """Directory replies parsed, one per code, with an ``is_object`` flag for diagnostics."""
    # Inside brackets, a body with anything after its object is no longer valid JSON.
    wrapped = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), "array<map<string,string>>",
                          {"allowSingleQuotes": "false"})
    body = F.when(F.size(wrapped) == 1, F.get(wrapped, 0))
    parsed = postal_replies.select("postal_code", "status", body.alias("_m"))
    fields = {name: F.col("_m").getItem(key) for name, key in DIRECTORY_FIELDS}
    has_error = F.coalesce(F.map_contains_key(F.col("_m"), ERROR_KEY), F.lit(False))
    usable = F.coalesce((F.col("status") == 200) & F.col("_m").isNotNull() & ~has_error
                        & (F.length(fields["street"]) > 0), F.lit(False))
    return one_per_key(parsed.select(
        "postal_code", "status",
        *[fields[name].alias(name) for name, _ in DIRECTORY_FIELDS],
        has_error.alias("has_error"), usable.alias("usable"),
        F.when(usable, street_address(*[fields[name] for name, _ in DIRECTORY_FIELDS])).alias("address"),
        F.col("_m").isNotNull().alias("is_object")))


def directory_reply_fields(postal_replies: DataFrame) -> DataFrame:
    """One row per asked code: address fields, error flag, usable flag and street address."""
    return parse_directory_replies(postal_replies).drop("is_object")


def _number(text: Column) -> Column:
    """A plain finite decimal number; null for anything else, such as ``5d`` or ``Infinity``."""
    plain = F.regexp_like(text, F.lit(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"))
    return F.when(plain, text.try_cast("double"))


# Only the first candidate's coordinates are read from a geocoder reply; the
# rest of each candidate (names, ids, scores) is skipped by the parser.
CANDIDATES = "array<struct<lat:string,lon:string>>"


def candidate_list(body: Column) -> Column:
    """The reply's candidates, parsed once; null unless the body is a JSON array."""
    return F.when(F.regexp_like(body, F.lit(r"^\s*\[")), F.from_json(body, CANDIDATES))


def geocoder_first_candidate(geocoder_replies: DataFrame, zero_is_miss: bool = True) -> DataFrame:
    """One row per asked address: candidate count and the first candidate's usable point.

    A zero (when ``zero_is_miss``) or unparsable first candidate is never
    replaced by a later one.  Each body is parsed a single time, where it is read.
    """
    ok = F.col("status") == 200
    parsed = geocoder_replies.select("address", "status", candidate_list(F.col("body")).alias("_c"),
                                     F.json_array_length("body").alias("_n"))
    n = F.when(ok, F.coalesce("_n", F.lit(0))).otherwise(F.lit(0))
    first = F.get(F.col("_c"), 0)
    out = parsed.select("address", "status", n.cast("int").alias("n_candidates"),
                        _number(first["lat"]).alias("lat"), _number(first["lon"]).alias("lon"))
    found = ok & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    if zero_is_miss:
        found = found & (F.col("lat") != 0) & (F.col("lon") != 0)
    return one_per_key(out.withColumn("usable", F.coalesce(found, F.lit(False))))


def geocoder_reply_reasons(geocoder_replies: DataFrame, zero_is_miss: bool = True) -> DataFrame:
    """One row per asked address with the reason it gave no usable point (null when it did)."""
    parsed = geocoder_replies.select("address", "status", candidate_list(F.col("body")).alias("_c"))
    reason = geocoder_failure_reason(F.col("_c"), zero_is_miss)
    return one_per_key(parsed.select("address", reason.alias("reason")))


def directory_failure_reason() -> Column:
    """Why a parsed directory reply cannot give a street address; 'ok' when it can."""
    return (F.when(F.col("status").isNull(), F.lit("no_reply"))
            .when(F.col("status") != 200, F.lit("status"))
            .when(~F.col("is_object"), F.lit("unparsable"))
            .when(F.col("has_error"), F.lit("error"))
            .when(F.coalesce(F.length(F.col("street")), F.lit(0)) == 0, F.lit("no_street"))
            .otherwise(F.lit("ok")))


def geocoder_failure_reason(candidates: Column, zero_is_miss: bool = True) -> Column:
    """Why an address gave no usable point (null when it did), first cause first.

    ``candidates`` is the reply's parsed candidate list (see :func:`candidate_list`).
    """
    first = F.get(candidates, 0)
    lat, lon = _number(first["lat"]), _number(first["lon"])
    zero = ((lat == 0) | (lon == 0)) if zero_is_miss else F.lit(False)
    return (F.when(F.col("status").isNull(), F.lit("no_reply"))
            .when(F.col("status") != 200, F.lit("status"))
            .when(candidates.isNull() | (F.size(candidates) == 0), F.lit("empty"))
            .when(zero, F.lit("zero"))
            .when(lat.isNull() | lon.isNull(), F.lit("unparsable")))
