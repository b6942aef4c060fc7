"""Build a training mix from raw documents using five ``stationcast.llm`` stages.

Each stage's output is written to the shared checkpoint directory and read back, so losing an executor recomputes at
most part of one stage. All stages preserve their input columns regardless of name, process texts of any length without
truncation, and return an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.llm.decontamination import drop_contaminated
from stationcast.llm.frames import materialize_result
from stationcast.llm.language import fit_language_classifier, filter_by_language
from stationcast.llm.mixing import mix_sources
from stationcast.llm.near_duplicates import drop_near_duplicates
from stationcast.llm.queries import read_corpus_table
from stationcast.llm.substrings import remove_repeated_passages


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows whose text is confidently classified as one of the languages in the ``lang`` column of ``docs``.

    A row's own ``lang`` may be null. Drops null and empty texts, texts with no letters, texts in a script not seen in
    training, and ties between languages. If no row has a language label, all rows are dropped. Duplicate rows are
    kept or dropped together.
    """
    return filter_by_language(docs, fit_language_classifier(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster connected by a similarity of at least 0.8.

    Exact duplicate rows are kept once. Rows with a null id, or with null or empty text, are retained.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 35-word passages, update ``n_chars``, and drop documents that become empty.

    Documents with no such passage, including null and empty ones, are unchanged. Every occurrence is removed, so all
    copies of a duplicate row with 35 or more words are dropped.
    """
    packed = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    cleaned = remove_repeated_passages(packed).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return cleaned.select(updated_row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all copies of documents that contain a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target weight; ``epoch`` numbers the copies of a document.

    Null is treated as a separate source. Texts that exceed their source's remaining budget are skipped, duplicate rows
    are sampled together, and null and empty texts have zero weight.
    """
    return mix_sources(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
