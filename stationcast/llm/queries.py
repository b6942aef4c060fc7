"""Queries that run each corpus operator on its full input table in a data folder, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.collocations import mine_collocations
from stationcast.llm.decontamination import find_benchmark_items
from stationcast.llm.extraction import extract_main_text, fit_block_labeller
from stationcast.llm.language import fit_language_classifier, identify_language
from stationcast.llm.licenses import scan_licenses
from stationcast.llm.mixing import mixture_shares
from stationcast.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from stationcast.llm.neighbours import nearest_neighbours
from stationcast.llm.substrings import remove_repeated_passages
from stationcast.llm.tokens import TokenCounter, count_tokens
from stationcast.llm.toxicity import fit_toxicity, score_toxicity
from stationcast.llm.urls import RULES_SCHEMA, judge_urls
from stationcast.session import create_small_df
from stationcast.storage import Folder

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return (Folder(spark, source) / f"{name}.parquet").read()


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for model evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def benchmark_decontamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the match locations."""
    doc_matches = find_benchmark_items(
        read_corpus_table(spark, source, "documents"),
        read_corpus_table(spark, source, "benchmark"),
    )
    n_items = F.size("matches")
    return doc_matches.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "matches",
    )


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Count the words that substring deduplication removes from each document, and hash the remaining words."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, source, "documents").select("doc_id", "text")
    )
    # The regex skips single spaces, which account for nearly all whitespace.
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s(?:\s+|(?<! ))", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mixing(spark: SparkSession, source: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return mixture_shares(read_corpus_table(spark, source, "documents"))


def url_filter(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page based on ``URL_RULES`` or host reputation."""
    return judge_urls(
        read_corpus_table(spark, source, "pages"),
        create_small_df(spark, URL_RULES, RULES_SCHEMA),
    )


def toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labelled documents that are not held out."""
    docs = read_corpus_table(spark, source, "documents")
    model = fit_toxicity(
        docs, read_corpus_table(spark, source, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents connected by a similarity of at least 0.85, and mark one per cluster to keep."""
    return near_duplicate_groups(
        read_corpus_table(spark, source, "documents"), SimilarityConfig(threshold=0.85)
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    docs = read_corpus_table(spark, source, "documents")
    predictions = identify_language(
        docs, fit_language_classifier(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """List the known licences declared in each document."""
    return scan_licenses(read_corpus_table(spark, source, "documents"))


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_corpus_table(spark, source, "embeddings")
    return nearest_neighbours(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def html_extraction(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, source, "pages")
    return extract_main_text(pages, fit_block_labeller(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window."""
    counter = TokenCounter.from_file(TOKENIZER_FILE, tokenizer_dir)
    doc_counts = count_tokens(read_corpus_table(spark, source, "documents"), counter)
    return doc_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def phrase_collocations(spark: SparkSession, source: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words per language."""
    return mine_collocations(read_corpus_table(spark, source, "documents"))
