"""The geocoding cascade as joins over distinct codes.

Tiers, first success wins: (1) the code cache, (2) the directory's street
address looked up in the geocoder replies, (3) a city-plus-code address,
(4) the centroid of the code's prefix, (5) the city's default point.
Only distinct codes travel through the lookups; register rows meet the
result once, in :func:`attach_coordinates`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlaspark.functions.codes import clean_code, code_prefix

TIERS = ("street", "city", "prefix", "default")


@dataclass(frozen=True)
class GeocodeSettings:
    """Parameters of the cascade for one city."""

    city_address_prefix: str = "Campo Alto, SB, Brasil, CEP "
    default_lat: float = -6.35
    default_lon: float = -43.55
    prefix_length: int = 4
    # A geocoder answer of exactly 0 for latitude or longitude counts as a miss.
    zero_is_miss: bool = True

    def __post_init__(self) -> None:
        if not 1 <= self.prefix_length <= 6:
            raise ValueError("prefix_length must be 1..6: the prefix table is broadcast")


def cache_entries(cache: DataFrame) -> DataFrame:
    """One entry per cleaned key; identical rows collapse and the latest ``cached_at`` wins.

    ``run`` is the run that looked the key up, 0 for entries from elsewhere.
    """
    run = F.coalesce("run", F.lit(0)) if "run" in cache.columns else F.lit(0)
    latest = F.max(F.struct("cached_at", "lat", "lon", "source", run.alias("run"))).alias("e")
    return (cache.groupBy(clean_code(F.col("postal_code")).alias("postal_code")).agg(latest)
            .select("postal_code", "e.lat", "e.lon", "e.source", "e.cached_at", "e.run"))


def code_rows(extract: DataFrame) -> DataFrame:
    """Distinct clean codes of extract rows (which carry ``clean_code``) with their row counts."""
    return (extract.where(F.col("clean_code").isNotNull())
            .groupBy("clean_code").agg(F.count(F.lit(1)).alias("rows")))


def pending_codes(codes: DataFrame, entries: DataFrame) -> DataFrame:
    """Codes without any cache entry; a remembered miss counts as an entry."""
    keys = entries.select(F.col("postal_code").alias("clean_code"))
    return codes.join(keys, "clean_code", "left_anti")


def city_address(code: Column, settings: GeocodeSettings) -> Column:
    return F.concat(F.lit(settings.city_address_prefix), code)


def lookup_addresses(codes: DataFrame, directory: DataFrame,
                     settings: GeocodeSettings = GeocodeSettings()) -> DataFrame:
    """Per code: the usable directory street address, the city address and the prefix."""
    streets = (directory.where(F.col("usable"))
               .select(F.col("postal_code").alias("clean_code"), F.col("address").alias("street_address")))
    return (codes.join(streets, "clean_code", "left")
            .withColumn("city_address", city_address(F.col("clean_code"), settings))
            .withColumn("prefix", code_prefix(F.col("clean_code"), settings.prefix_length)))


def address_lookups(addresses: DataFrame) -> DataFrame:
    """One row per (code, tier, address asked): tier 2 for the street, 3 for the city address."""
    asked = F.array(
        F.struct(F.lit(2).alias("tier"), F.col("street_address").alias("address")),
        F.struct(F.lit(3).alias("tier"), F.col("city_address").alias("address")))
    return (addresses.select("clean_code", F.explode(asked).alias("a"))
            .select("clean_code", "a.tier", "a.address")
            .where(F.col("address").isNotNull()))


def tier_results(addresses: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per code: street address and the usable street and city points (null when unusable).

    Each address tier is a left join with the usable geocoder replies (one
    row per address), so a code keeps exactly one row.
    """
    usable = candidates.where(F.col("usable")).select("address", "lat", "lon")
    street = usable.select(F.col("address").alias("street_address"),
                           F.struct("lat", "lon").alias("street"))
    city = usable.select(F.col("address").alias("city_address"), F.struct("lat", "lon").alias("city"))
    return (addresses.join(street, "street_address", "left").join(city, "city_address", "left")
            .select("clean_code", "street_address", "street", "city"))


def prefix_table(prefixes: DataFrame, settings: GeocodeSettings = GeocodeSettings()) -> DataFrame:
    """One centroid per prefix, broadcast: a prefix of n digits has at most 10**n values."""
    one = (prefixes.groupBy("prefix").agg(F.min(F.struct("lat", "lon")).alias("p"))
           .select("prefix", F.col("p.lat").alias("p_lat"), F.col("p.lon").alias("p_lon")))
    return F.broadcast(one)


def resolve_pending(pending: DataFrame, directory: DataFrame, candidates: DataFrame,
                    prefixes: DataFrame, settings: GeocodeSettings = GeocodeSettings()) -> DataFrame:
    """Tiers 2-5 for codes with no cache entry: never null, one row per code.

    Output: clean_code, lat, lon, source, street_address, street, city, has_prefix.
    """
    addresses = lookup_addresses(pending.select("clean_code"), directory, settings)
    results = tier_results(addresses, candidates)
    with_prefix = (results
                   .withColumn("prefix", code_prefix(F.col("clean_code"), settings.prefix_length))
                   .join(prefix_table(prefixes, settings), "prefix", "left"))
    default = F.struct(F.lit(settings.default_lat).alias("lat"), F.lit(settings.default_lon).alias("lon"),
                       F.lit("default").alias("source"))
    chosen = F.coalesce(
        F.when(F.col("street").isNotNull(),
               F.struct(F.col("street.lat").alias("lat"), F.col("street.lon").alias("lon"),
                        F.lit("street").alias("source"))),
        F.when(F.col("city").isNotNull(),
               F.struct(F.col("city.lat").alias("lat"), F.col("city.lon").alias("lon"),
                        F.lit("city").alias("source"))),
        F.when(F.col("p_lat").isNotNull(),
               F.struct(F.col("p_lat").alias("lat"), F.col("p_lon").alias("lon"),
                        F.lit("prefix").alias("source"))),
        default)
    return with_prefix.select("clean_code", chosen.alias("r"), "street_address", "street", "city",
                              F.col("p_lat").isNotNull().alias("has_prefix")) \
        .select("clean_code", "r.lat", "r.lon", "r.source", "street_address", "street", "city", "has_prefix")


def resolve_codes(codes: DataFrame, entries: DataFrame, directory: DataFrame, candidates: DataFrame,
                  prefixes: DataFrame, settings: GeocodeSettings = GeocodeSettings()) -> DataFrame:
    """Every distinct code with its coordinates, tier and whether the cache answered.

    Output: clean_code, rows, lat, lon, coord_source, from_cache.
    """
    cached = (codes.join(entries.select(F.col("postal_code").alias("clean_code"), "lat", "lon",
                                        F.col("source").alias("coord_source")), "clean_code", "inner")
              .withColumn("from_cache", F.lit(True)))
    pending = pending_codes(codes, entries)
    fresh = (resolve_pending(pending, directory, candidates, prefixes, settings)
             .select("clean_code", "lat", "lon", F.col("source").alias("coord_source"))
             .join(pending, "clean_code")
             .withColumn("from_cache", F.lit(False)))
    cols = ["clean_code", "rows", "lat", "lon", "coord_source", "from_cache"]
    return cached.select(*cols).unionByName(fresh.select(*cols))


def cache_snapshot(entries: DataFrame, fresh: DataFrame) -> DataFrame:
    """Next cache: old entries unchanged plus the newly resolved codes (disjoint keys)."""
    old = entries.select("postal_code", "lat", "lon", "source")
    new = fresh.select(F.col("clean_code").alias("postal_code"), "lat", "lon", "source")
    return old.unionByName(new)


def known_points(entries: DataFrame) -> DataFrame:
    """Cache entries as clean_code, lat, lon, coord_source; an entry without a latitude is a miss and has none of them."""
    found = F.col("lat").isNotNull()
    return entries.select(F.col("postal_code").alias("clean_code"), "lat", F.when(found, F.col("lon")).alias("lon"),
                          F.when(found, F.col("source")).alias("coord_source"))


def attach_coordinates(extract: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join coordinates by clean code; the row count never changes.

    ``lookup`` must hold at most one row per ``clean_code``; pass it through
    :func:`atlaspark.operators.joins.sized_lookup` so that a hot code (the
    city's general code holds a large share of rows) never needs a shuffle.
    """
    return extract.join(lookup.select("clean_code", "lat", "lon", "coord_source"), "clean_code", "left")
