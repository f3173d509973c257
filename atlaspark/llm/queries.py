"""Jobs over the text tables of a folder; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.llm import (bpe, byte_bpe, collocations, exact_dedup, html_text, minhash_dedup, packing, periodic_runs,
                           toxicity, url_filter)
from atlaspark.llm.rows import number_rows


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which row of those with the same text stays, ignoring the case of A-Z."""
    rows = number_rows(read(spark, folder, "documents").select("doc_id", "text"))
    return exact_dedup.duplicate_groups(rows).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group that links of at least 85 per cent shingle similarity reach."""
    rows = number_rows(read(spark, folder, "documents").select("doc_id", "text"))
    return minhash_dedup.near_duplicates(rows).drop("row_tag")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into as few sequences of 2048 as the plan finds."""
    return packing.pack(read(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def decimal_sha256(ids: pd.Series) -> pd.Series:
    """Digest of token ids written as decimal numbers with commas between them."""
    return pd.Series([hashlib.sha256(",".join(map(str, np.frombuffer(x, np.uint32).tolist())).encode()).hexdigest()
                      for x in ids])


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    vocabulary = os.environ["TOKENIZER_DIR"]
    encoded = bpe.encode(read(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    digested = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                              F.pandas_udf(decimal_sha256, "string")("ids").alias("ids_sha256"), "ids")
    return bpe.decode(digested, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


URL_RULES = [url_filter.Rule("allow", "org/"), url_filter.Rule("block", "example.org/es/"),
             url_filter.Rule("block", "example.org/en/1"), url_filter.Rule("allow", "com/fr/"),
             url_filter.Rule("block", "com/de/")]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' URLs are allowed, by rule or by the language models that the rules' verdicts train."""
    return url_filter.judge(read(spark, folder, "pages"), URL_RULES)


def held_out() -> Column:
    """Whether a document's label is kept from training: every fifth by a checksum of its id; never for a null id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels; the rest is held out."""
    labels = read(spark, folder, "labels").where(~held_out())
    scored = toxicity.score_documents(read(spark, folder, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    return html_text.main_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def id_list_sha256(ids: pa.Array) -> pa.Array:
    """Digest of token ids written as decimal numbers with one space between them."""
    def digest(value: bytes) -> str:
        numbers, found = np.frombuffer(value, "<u4"), hashlib.sha256()
        for at in range(0, len(numbers), 1 << 18):
            found.update((" " if at else "").encode() + " ".join(map(str, numbers[at : at + (1 << 18)].tolist())).encode())
        return found.hexdigest()
    return pa.array((digest(value.as_buffer()) for value in ids), pa.string())


def byte_token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's byte-level ids and of the bytes decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(read(spark, folder, "documents").select("doc_id", "text"), ranks, F.col("text"))
    return byte_bpe.decode(encoded.drop("text"), ranks, F.col("ids")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.arrow_udf(id_list_sha256, "string")("ids").alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def run_summaries(docs: DataFrame) -> DataFrame:
    """For each document (doc_id, text) how many runs of repeated words it has, its strongest one, and digests of the
    list of runs and of the text with one period left of each run."""
    found = periodic_runs.run_lengths(docs.select("doc_id", "text")).withColumn("best", periodic_runs.strongest(F.col("runs")))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most, against how often their parts occur."""
    return collocations.collocations(read(spark, folder, "documents"))
