"""The corpus operators applied to a folder of tables, with production parameters.

Every function takes (spark, tables_dir) and returns the whole result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .cross_tokenizer import align_tokenizers, vocabulary_files
from .decontaminate import find_benchmark_items
from .exact_dedup import group_exact_copies
from .fingerprint import fingerprint_documents
from .jaccard_join import jaccard_components
from .line_dedup import drop_repeated_lines
from .main_text import extract_main_text
from .packing import pack_documents
from .quality import THRESHOLD, fit_quality_model, score_quality
from .sharding import shard_documents
from .storage import scratch_folder
from .token_files import ids_checksum, read_token_files, write_token_files
from .tokens import tokenizer_file
from .url_filter import UrlClassifier, judge_urls, labels_from_terms

#: Verdicts by host and path; the longest that fits an address holds.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]
#: Words in host names of advertising, gambling, adult and link-farm sites.
BAD_HOST_TERMS = ("ads", "adult", "bet", "bets", "betting", "casino", "gambling", "pills", "poker", "porn", "sex", "spam", "track", "tracker", "xxx")


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_main_text(read(spark, tables_dir, "pages"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fingerprint_documents(read(spark, tables_dir, "documents"))


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token files and returns each document's position and checksum as read from them."""
    folder = scratch_folder(spark, "token-files")
    write_token_files(read(spark, tables_dir, "documents"), folder, tokenizer_file())
    return read_token_files(spark, folder, "ids_crc32 long", ids_checksum)


def held_out(doc_id: str = "doc_id"):
    """Documents kept from training: a fifth, by the checksum of the id's decimal digits."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(docs, read(spark, tables_dir, "labels").where(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jaccard_components(read(spark, tables_dir, "documents"), words=3, percent=90)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pack_documents(read(spark, tables_dir, "documents"), tokenizer_file()).drop("ids")


def benchmark_items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_benchmark_items(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    sharded = shard_documents(read(spark, tables_dir, "documents"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = drop_repeated_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_exact_copies(read(spark, tables_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align_tokenizers(read(spark, tables_dir, "documents"), vocabulary_files())


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = read(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES, UrlClassifier(labels_from_terms(pages, BAD_HOST_TERMS)))
