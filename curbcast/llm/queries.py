"""Full-table queries that run the corpus operators with their production settings.

Each query takes a SparkSession and a folder of Parquet tables: `documents`, `labels`, `pages` and `embeddings`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    size,
    transform,
    when,
)

from curbcast.llm.documents import document_id
from curbcast.llm.exact_dedup import exact_duplicates
from curbcast.llm.licenses import LICENSE_NAMES, find_notices
from curbcast.llm.line_dedup import delete_repeated_runs
from curbcast.llm.packing import chunk_documents, pack_pieces
from curbcast.llm.pivot_search import build_index, quantize, top_k
from curbcast.llm.quality import MIN_SCORE, QualityModel, fit_quality_model
from curbcast.llm.simhash import find_near_duplicate_groups
from curbcast.llm.unigram import UnigramModel, encode_documents
from curbcast.llm.url_templates import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Keywords used to label a URL as spam.
SPAM_WORDS = tuple(
    "ads adult bets betting casino jackpot lottery payday pills poker porn spam viagra xxx".split()
)


def table_path(folder: str, table: str) -> str:
    """Return the Parquet path of a corpus table."""
    return f"{folder}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(folder, table))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout split excluded from training, or null for a null id."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, folder: str) -> QualityModel:
    """Train the quality model on `docs` using the labels in `folder`, excluding the holdout split."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~is_held_out())
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by rule, falling back to path templates labelled by the rules and spam keywords."""
    has_spam_word = col("url").rlike(f"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES, when(has_spam_word, True)).drop("url")


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids, byte-fallback count, and round-trip decoding check."""
    encoded = encode_documents(
        read_table(spark, folder, "documents"), UnigramModel.from_file(), verify=True
    )
    return encoded.withColumn("n_pieces", size("ids").cast("long"))


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    groups = exact_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's placement and token id checksum."""
    pieces = chunk_documents(read_table(spark, folder, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and spans. Base matches are exact matches of the three license names.

    `score` is the best match's edit similarity (1 - edits / notice length), or 0 if there is no match.
    """

    def format_labels(matches_column: str) -> Column:
        return array_join(array_sort(array_distinct(col(matches_column)["label"])), ",")

    license_names = [notice.phrase for notice in LICENSE_NAMES]
    base_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(license_names),
    )
    similarities = transform(
        "matches", lambda match: 1 - match["edits"] / length(match["phrase"])
    )
    scanned_docs = find_notices(read_table(spark, folder, "documents")).withColumn(
        "base", base_matches
    )
    return scanned_docs.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        "matches",
    )


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with duplicate runs of lines removed, along with the deleted line numbers."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    deduplicated = delete_repeated_runs(docs, deleted_column="deleted_lines")
    return deduplicated.withColumn(
        "n_deleted_lines", size("deleted_lines").cast("long")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for ids divisible by 50, with embeddings quantized to 1/256."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k(build_index(vectors), queries, 5)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents")
    score = train_quality_model(docs, folder).score()
    scored = docs.select(
        document_id(), is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))
