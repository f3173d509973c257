"""URL filtering by rules and, where none fits, by two character language models.

The models are variable-order Markov models of accepted and rejected URLs.  A
character's probability after a context mixes what was seen there with the
probability after the next shorter context.  Each character of a URL is judged
in the longest context in which either class has shown it; the mean of the
logarithms' differences is compared with a threshold calibrated on URLs that the
models have not seen.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atlaspark.operators.joins import sized_lookup
from atlaspark.session import cut_lineage

LONGEST = 5  # characters of a gram: one more than the longest context
SMOOTHING = 2.0
ALPHABET = 256
HELD_OUT = 5  # every fifth known URL calibrates
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """``verdict`` for URLs of a host and its subdomains whose path starts like the rule's."""

    verdict: str
    address: str


def parse(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _UPPER.lower()),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def address(url: Column) -> Column:
    """All of a URL after ``://``, its host with A-Z lower-cased; what the models read."""
    rest = F.substring(url, F.locate("://", url) + 3, F.length(url))
    return F.when(F.locate("://", url) > 0, F.concat(parse(url)[0], F.regexp_extract(rest, "(?s)^[^/?#]*(.*)", 1))).otherwise("")


def apply_rules(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Address and verdict of the longest fitting rule, null without one."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.address)):
        of, _, start = rule.address.partition("/")
        fits = ((host == of) | host.endswith("." + of)) & path.startswith("/" + start)
        found, verdict = F.when(fits, F.lit(rule.address)).otherwise(found), F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return found, verdict


def _grams(urls: DataFrame) -> DataFrame:
    """Every run of 1 to LONGEST characters, by its last character's place; a space marks the start."""
    ends = urls.select("*", F.explode(F.sequence(F.lit(2), F.length("address") + 1)).alias("end"))
    padded = F.concat(F.lit(" "), F.col("address"))
    return (ends.where("length(address) > 0").withColumn("padded", padded)
            .withColumn("size", F.explode(F.sequence(F.lit(1), F.least(F.lit(LONGEST), F.col("end")))))
            .withColumn("gram", F.expr("substring(padded, end - size + 1, size)")).drop("padded", "address"))


def fit(known: DataFrame) -> DataFrame:
    """Model of URLs with a verdict: for each gram, the log-probability ratio of its last character.

    ``known`` has address and verdict (allow or block).  Returns gram, ratio.
    """
    sums = {"allow": "a", "block": "b"}
    counts = cut_lineage(_grams(known).groupBy("size", "gram").agg(
        *[F.sum((F.col("verdict") == v).cast("double")).alias(c) for v, c in sums.items()]), "grams")
    shorter = F.expr("substring(gram, 1, size - 1)")
    totals = counts.groupBy("size", shorter.alias("context")).agg(F.sum("a").alias("all_a"), F.sum("b").alias("all_b"))
    model = None
    for size in range(1, LONGEST + 1):
        here = counts.where(F.col("size") == size).withColumn("context", shorter).join(
            totals.where(F.col("size") == size).drop("size"), "context")
        if model is None:
            here = here.withColumns({f"p_{c}": F.lit(1.0 / ALPHABET) for c in "ab"})
        else:
            below = last.select(F.col("gram").alias("tail"), F.col("q_a").alias("p_a"), F.col("q_b").alias("p_b"))
            here = here.withColumn("tail", F.expr("substring(gram, 2, size - 1)")).join(below, "tail")
        last = here.select("gram", *[((F.col(c) + SMOOTHING * F.col(f"p_{c}")) / (F.col(f"all_{c}") + SMOOTHING)).alias(f"q_{c}")
                                     for c in "ab"])
        model = last if model is None else model.unionByName(last)
    return model.select("gram", F.log(F.col("q_a") / F.col("q_b")).alias("ratio"))


def score(urls: DataFrame, model: DataFrame) -> DataFrame:
    """Mean log-likelihood difference per character of each row_tag; URLs without a known character are left out."""
    judged = _grams(urls.select("row_tag", "address")).join(model, "gram")
    longest = judged.groupBy("row_tag", "end").agg(F.max(F.struct("size", "ratio")).alias("best"))
    return longest.groupBy("row_tag").agg(F.avg("best.ratio").alias("score"))


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Judge every URL: by the longest fitting rule, else by the models learned from those that rules judge.

    ``pages`` has page_id and url; other columns are ignored.  URLs that no model
    can tell (null, empty, or nothing to learn from) are allowed.  Repeated rows
    stay; an empty table gives no rows.

    Returns page_id, host, path, rule, verdict, score (null where a rule fits).
    """
    host, path = parse(F.col("url"))
    rule, verdict = apply_rules(F.col("host"), F.col("path"), rules)
    rows = cut_lineage(
        pages.select("page_id", host.alias("host"), path.alias("path"), address(F.col("url")).alias("address"), F.monotonically_increasing_id().alias("row_tag"))
        .withColumns({"rule": rule, "verdict": verdict}), "urls")
    held = F.pmod(F.xxhash64("address"), F.lit(HELD_OUT)) == 0
    known = rows.where("verdict IS NOT NULL")
    model = sized_lookup(fit(known.where(~held)))
    scores = cut_lineage(score(rows.where(F.col("verdict").isNull() | held), model), "scores")
    means = {r["verdict"]: r["mean"] for r in scores.join(known, "row_tag").groupBy("verdict")
             .agg(F.avg("score").alias("mean")).collect()}  # two rows
    threshold = sum(means.values()) / 2 if len(means) == 2 else 0.0
    told = F.when(F.col("score") < threshold, "block").otherwise("allow")
    return rows.join(scores, "row_tag", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", told).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("score")).alias("score"))
