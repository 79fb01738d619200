"""The corpus operators applied to whole tables.

Each function takes a session and the folder with the tables, and returns the full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.llm import (bpe, fill_in_middle, hash_search, html_text, licenses, metric_search, ngram_join, packing, quality, recount, repeated_text, url_filter,
                           vector_codes)
from civicmart.llm.common import staged
from civicmart.llm.tokens import tokenizer_path
from civicmart.sources.tables import read_table

BYTE_TOKENIZER, WORD_TOKENIZER = "byte_bpe_50k.json", "word_bpe_49k.json"
#: Ends each document in a packed sequence.
END_ID = 1
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block"))
#: E-mail addresses, IPv4 addresses and phone numbers. An address is tried only from its first character, so long words cost no more than others.
PERSONAL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+\.[A-Za-z]{2,}|\b(?:\d{1,3}\.){3}\d{1,3}\b|\+?\d[\d ()-]{7,}\d"


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's url judged by the list of allowed and blocked hosts and paths."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, tables, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's tokens lie in the packed training sequences."""
    examples = packing.tokenized(read_table(spark, tables, "documents"), tokenizer_path(BYTE_TOKENIZER), END_ID)
    return packing.pack(examples).select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_counts_after_redaction(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of every document before and after its personal data is masked."""
    masked = F.transform(F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0)), F.length)
    skipped = F.transform(F.split("text", PERSONAL), F.length)
    edits = F.zip_with(skipped, masked, lambda skip, length: F.struct(skip.alias("skip"), length.alias("length"), F.lit("[masked]").alias("replacement")))
    edits = F.filter(edits, lambda edit: edit["length"].isNotNull())  # what follows the last match is no edit
    edits = F.when(F.col("text").rlike(PERSONAL), edits)  # most texts need only this one pass
    return recount.recount(read_table(spark, tables, "documents"), edits, tokenizer_path(BYTE_TOKENIZER)).drop("text")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, tables, "pages").select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    result = quality.judged(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return result.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "verdict")


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector, among all others."""
    vectors = metric_search.whole_vectors(read_table(spark, tables, "embeddings"))
    return metric_search.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_passages_removed(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    return repeated_text.without_repeats(read_table(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", (F.length("kept") + F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])).alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def stated_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that documents state, by the sentences that make them up."""
    return licenses.recognise_licenses(read_table(spark, tables, "documents"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.9 or more of their three-word shingles."""
    return ngram_join.jaccard_groups(read_table(spark, tables, "documents"), n=3, percent=90)


def encoded_and_decoded(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = bpe.encode_texts(read_table(spark, tables, "documents"), tokenizer_path(WORD_TOKENIZER))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def approximate_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """About the twenty highest inner products for every twentieth vector, among all others."""
    vectors = read_table(spark, tables, "embeddings")
    return hash_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def infilling_texts(spark: SparkSession, tables: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the result and of the text rebuilt from it."""
    made = fill_in_middle.rearrange(read_table(spark, tables, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))


def vector_code_table(spark: SparkSession, tables: str) -> DataFrame:
    """Short codes of all vectors, with what they lose for each vector and each label."""
    coded, books = vector_codes.compress(read_table(spark, tables, "embeddings"))
    coded = staged(coded.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256")))
