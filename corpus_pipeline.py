"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: documents of poor quality go, one document
of each group of near copies stays, passages that occur earlier are cut out, and the rest
is tokenised and packed. Every stage's result is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.llm import ngram_join, packing, quality, repeated_text
from civicmart.llm.common import staged
from civicmart.llm.queries import BYTE_TOKENIZER, END_ID
from civicmart.llm.tokens import tokenizer_path
from civicmart.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    rows = docs.withColumn("document", F.struct(*docs.columns))  # each row goes with its own verdict, as a doc_id may be null or repeated
    return quality.judged(rows, read_table(spark, sf_dir, "labels"), ("document",)).where("kept").select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group with similar five-word shingles: one row, also where a doc_id is null or repeated."""
    rows = staged(docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row")), "numbered")  # written, so that the numbers stay
    doc_id = F.col("document.doc_id")
    key = F.struct(doc_id.isNull().alias("unnamed"), F.coalesce(doc_id, F.lit(0).cast(docs.schema["doc_id"].dataType)).alias("doc_id"), "row")
    groups = ngram_join.jaccard_groups(rows.select(key.alias("doc_id"), "document.text"), n=5, percent=80)
    return rows.join(groups.where("doc_id <> component_id").select("doc_id.row"), "row", "left_anti").select("document.*")


def fresh_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 100 bytes or more that occur earlier; those left empty go.

    A character of which a cut leaves only some bytes is dropped. A column ``n_chars`` follows the text.
    """
    cut = repeated_text.without_repeats(docs).where("text <> ''")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, packed into sequences."""
    return packing.pack(packing.tokenized(docs, tokenizer_path(BYTE_TOKENIZER), END_ID))


STAGES = [("quality rules", good_documents), ("near duplicates", distinct_documents), ("repeated passages", fresh_text), ("packing", training_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
