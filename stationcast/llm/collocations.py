"""Mine collocations: frequent phrases whose parts rarely occur separately and that no longer phrase subsumes."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationcast.llm.frames import shuffle_partitions, stored
from stationcast.llm.phrase_counts import PhraseCountConfig, frequent_phrases

SCORE_SCALE = 1_000_000
_MERGE_FAN_IN = 256
_PHRASE_KEY = ["lang", "phrase"]


def _slice_phrase(count: Column) -> Column:
    """Return the first ``count`` words of ``phrase``, or the last ``-count`` words if ``count`` is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def _drop_subsumed_phrases(phrases: DataFrame, subsumption_percent: int) -> DataFrame:
    """Drop phrases subsumed by a longer one. Checking one-word extensions to the left and right is sufficient."""
    length = F.col("length")
    subphrases = F.explode(
        F.array(_slice_phrase(length - 1), _slice_phrase(1 - length))
    ).alias("phrase")
    extensions = phrases.filter(length > 2).select("lang", subphrases, "count")
    max_counts = extensions.groupBy(*_PHRASE_KEY).agg(
        F.max("count").cast("decimal(19)").alias("extended")
    )
    is_subsumed = 100 * F.col("extended") >= subsumption_percent * F.col("count").cast(
        "decimal(19)"
    )
    return phrases.join(max_counts.hint("merge"), _PHRASE_KEY, "left").filter(
        ~F.coalesce(is_subsumed, F.lit(False))
    )


def _score_weakest_splits(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each phrase's minimum score over all split points, with the left and right counts for that split."""
    splits = phrases.withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))
    )
    subphrases = F.posexplode(
        F.array(_slice_phrase(F.col("k")), _slice_phrase(F.col("k") - F.col("length")))
    ).alias("side", "part")
    # Both join inputs come directly from a shuffle, so Spark can split partitions skewed by very common words.
    parts = stored(
        splits.select(*_PHRASE_KEY, F.col("count").alias("a"), "k", subphrases)
    )
    part_counts = parts.join(
        counts.selectExpr("lang", "phrase AS part", "count").hint("merge"),
        ["lang", "part"],
    )
    side_counts = (
        F.max(F.when(F.col("side") == side, F.col("count"))).alias(name)
        for side, name in enumerate("lr")
    )
    score = F.expr(
        f"{2 * SCORE_SCALE} * CAST(a AS DECIMAL(19)) DIV (CAST(l AS DECIMAL(19)) + r)"
    ).alias("score")
    split_counts = (
        part_counts.repartition(*_PHRASE_KEY)
        .groupBy(*_PHRASE_KEY, "a", "k")
        .agg(*side_counts)
    )
    min_scores = split_counts.groupBy(*_PHRASE_KEY, "a").agg(
        F.min(F.struct(score, "k", "l", "r")).alias("cut")
    )
    return min_scores.select(*_PHRASE_KEY, "a", "cut.l", "cut.r", "cut.score")


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Select the ``top`` phrases per language by tree reduction, so no task sorts all phrases of a language."""

    def select_top_k(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        return df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= top
        )

    num_partitions = shuffle_partitions(scored.sparkSession)
    for level in range(math.ceil(math.log(num_partitions, _MERGE_FAN_IN)), 0, -1):
        scored = select_top_k(
            scored,
            "lang",
            F.pmod(F.xxhash64("phrase"), F.lit(num_partitions)) % _MERGE_FAN_IN**level,
        )
    return select_top_k(scored, "lang").withColumn("rank", F.col("rank").cast("long"))


def rank_collocations(
    counts: DataFrame, top: int = 2000, subsumption_percent: int = 80
) -> DataFrame:
    """Rank the output of ``frequent_phrases`` and return the ``top`` phrases per language.

    Output columns are lang, rank, phrase, a, l, r, n and score. ``a`` is the phrase count, ``n`` is the language's
    total word count, and ``l`` and ``r`` are the counts of the left and right parts of the split phrase. The score is
    the Dice coefficient 2a / (l + r), computed exactly in integer millionths. The lowest-scoring split is used, with
    ties going to the earliest.

    A phrase is dropped if a longer frequent phrase accounts for at least ``subsumption_percent`` percent of its
    occurrences. Phrases are ranked by descending score, then descending ``a``, then byte order.
    """
    phrases = _drop_subsumed_phrases(counts.filter("length > 1"), subsumption_percent)
    totals = counts.filter("length = 0").selectExpr("lang", "count AS n")
    ranked = _top_k_per_language(_score_weakest_splits(phrases, counts), top).join(
        totals.hint("merge"), "lang"
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_collocations(
    docs: DataFrame,
    counting: PhraseCountConfig = PhraseCountConfig(),
    top: int = 2000,
    subsumption_percent: int = 80,
) -> DataFrame:
    """Run ``rank_collocations`` on the frequent phrases in ``docs``. See ``frequent_phrases`` for input edge cases."""
    return rank_collocations(frequent_phrases(docs, counting), top, subsumption_percent)
