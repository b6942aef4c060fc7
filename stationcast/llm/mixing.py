"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit its target word count. To fill the remainder, each document
gets an exponential random key divided by its quality, and documents are selected greedily in key order. Documents that
exceed the remaining budget are skipped, and selection continues until nothing else fits. Only sizes and keys are
sorted, and the result is a few (key, size) cutoffs per source, so document text never needs to be shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.frames import shuffle_partitions, stored, uniform, row_struct
from stationcast.llm.words import WORD_PATTERN
from stationcast.operators.lookup import Lookup
from stationcast.operators.totals import with_exclusive_prefix_sum

MIN_QUALITY = 1e-6
# Lookahead per sampling pass, in words beyond the remaining budget. Reduces passes without affecting the sample.
_SWEEP_WORDS = 50_000


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for source mixing.

    ``weights`` are assigned cyclically to sources sorted by code point, nulls last. The total word budget is
    ``budget`` times the corpus word count and is split by weight. Each source is capped at ``max_epochs`` times its
    own word count, and any shortfall is redistributed to the other sources.
    """

    weights: Sequence[float] = (5, 2, 1)
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if (
            not self.weights
            or min(self.weights) <= 0
            or self.budget < 0
            or self.max_epochs < 1
        ):
            raise ValueError(
                "weights and epochs must be positive, and the budget must not be negative"
            )


def prose_quality(text: Column) -> Column:
    """Return a quality score that is 1 for plain prose and approaches 0 as the ratio of non-prose symbols increases."""
    symbol_count = F.regexp_count(text, F.lit(r"[!#$%&*+<=>@^_|~]"))
    return F.pow(1 - F.try_divide(symbol_count, F.length(text)), 8)


def _source_key() -> Column:
    """Encode the source as a non-null string key that sorts null sources last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1")).alias(
        "source_key"
    )


def _sampling_key(quality: Column | None, config: MixtureConfig) -> Column:
    quality = (
        prose_quality(F.col("text")) if quality is None else quality.cast("double")
    )
    weight = F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(MIN_QUALITY))
    return (-F.log(uniform(F.lit(config.seed), "doc_id", "text")) / weight).alias("key")


def _word_count() -> Column:
    return (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )


def _measure_documents(
    docs: DataFrame, quality: Column | None, config: MixtureConfig
) -> DataFrame:
    return stored(
        docs.select(
            "doc_id",
            "source",
            _source_key(),
            _word_count(),
            _sampling_key(quality, config),
        )
    )


def _compute_source_targets(units: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's size, target word count, full epochs, and remaining word budget (``gap``)."""
    sources = units.groupBy("source_key").agg(
        F.sum("words").alias("source_size"), F.lit(1).alias("one")
    )
    weights = F.array(*(F.lit(float(weight)) for weight in config.weights))
    weight = weights[(F.col("before") % len(config.weights)).cast("int")]
    sources = stored(
        with_exclusive_prefix_sum(sources, [], ["source_key"], "one").withColumn(
            "weight", weight
        )
    )

    # Water-filling: increase the words per unit of weight until no additional source reaches its cap.
    cap = F.col("source_size") * config.max_epochs
    words_per_weight = 0.0
    prev_num_capped = -1
    while True:
        is_capped = cap <= F.col("weight") * words_per_weight
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * config.budget
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or uncapped_weight is None:
            break
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped

    target = F.least(cap.cast("double"), F.col("weight") * words_per_weight)
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0))
    columns = {
        "target": target,
        "epochs": epochs,
        "gap": target - epochs * F.col("source_size"),
    }
    return sources.withColumns(columns).select("source_key", "source_size", *columns)


def _join_plan(plan: Lookup, df: DataFrame) -> DataFrame:
    return plan.attach(
        df, spread=F.pmod(F.xxhash64("key"), F.lit(shuffle_partitions(df.sparkSession)))
    )


def _make_cutoff(key: Column, size: Column) -> Column:
    """Build a cutoff that selects all documents up to both ``key`` and ``size``, inclusive.

    This is valid because if a document fits, every earlier document of the same size or smaller also fit.
    """
    return F.struct(key.alias("key"), size.alias("size"))


def _is_sampled() -> Column:
    return F.exists(
        "corners",
        lambda cutoff: (F.col("key") <= cutoff["key"])
        & (F.col("words") <= cutoff["size"]),
    )


def _first_fit(candidates: Column, budget: Column, cutoffs: Column) -> Column:
    """Greedily select the (key, size) candidates that fit, in order, and return the remaining budget and cutoffs."""

    def select_if_fits(acc: Column, document: Column) -> Column:
        retained_cutoffs = F.filter(
            acc["corners"], lambda cutoff: cutoff["size"] > document["size"]
        )
        remaining_budget = (acc["gap"] - document["size"]).alias("gap")
        updated = F.struct(
            remaining_budget,
            F.array_append(retained_cutoffs, document).alias("corners"),
        )
        return F.when(document["size"] <= acc["gap"], updated).otherwise(acc)

    return F.aggregate(
        candidates,
        F.struct(budget.alias("gap"), cutoffs.alias("corners")),
        select_if_fits,
    )


def _run_sampling_pass(plan: Lookup, candidates: DataFrame) -> Lookup:
    """Select the longest prefix of candidates within each source's budget, then apply first-fit to the lookahead."""
    cumulative = _join_plan(
        plan, with_exclusive_prefix_sum(candidates, ["source_key"], ["key"], "words")
    )
    fits = F.col("before") + F.col("words") <= F.col("gap")
    budget = F.max("gap")
    prefix_cutoffs = F.array(
        _make_cutoff(
            F.max(F.when(fits, F.col("key"))), F.max(F.when(fits, F.col("words")))
        )
    )
    # Every candidate has at least one word, so at most _SWEEP_WORDS documents are collected per source.
    lookahead = F.sort_array(
        F.collect_list(F.when(~fits, _make_cutoff(F.col("key"), F.col("words"))))
    )
    selection = _first_fit(
        lookahead, budget - F.sum(F.when(fits, F.col("words"))), prefix_cutoffs
    )
    in_range = cumulative.filter(F.col("before") < F.col("gap") + _SWEEP_WORDS)
    pass_results = in_range.groupBy("source_key").agg(
        F.max("key").alias("reached"), selection.alias("swept")
    )
    updates = {
        "gap": F.coalesce("swept.gap", "gap"),
        "seen": F.coalesce("reached", "seen"),
        "corners": F.coalesce(F.concat("corners", "swept.corners"), "corners"),
    }
    updated_plan = plan.table.join(pass_results, "source_key", "left").withColumns(
        updates
    )
    return Lookup(updated_plan.select(*plan.table.columns), ["source_key"])


def _build_sampling_plan(units: DataFrame, config: MixtureConfig) -> Lookup:
    """Compute per-source targets and cutoffs (``corners``), running sampling passes until no remaining document fits."""
    initial_state = {
        "seen": F.lit(-1.0),
        "corners": F.array().cast("array<struct<key: double, size: long>>"),
    }
    plan = Lookup(
        _compute_source_targets(units, config).withColumns(initial_state),
        ["source_key"],
    )
    candidates = non_empty = units.filter("words > 0")
    while not (
        candidates := stored(
            _join_plan(plan, candidates).filter("key > seen AND words <= gap")[
                units.columns
            ]
        )
    ).isEmpty():
        plan = _run_sampling_pass(plan, candidates)

    # Also select the smallest skipped document if it brings the total closer to the target.
    rounding_candidates = _join_plan(plan, non_empty).filter(
        ~_is_sampled() & (F.col("words") < 2 * F.col("gap"))
    )
    smallest = rounding_candidates.groupBy("source_key").agg(
        F.min(F.struct("words", "key")).alias("last")
    )
    extra_cutoff = F.when(
        F.col("last").isNotNull(), _make_cutoff(F.col("last.key"), F.col("last.words"))
    )
    joined = plan.table.join(smallest, "source_key", "left")
    return Lookup(
        joined.withColumn(
            "corners", F.array_compact(F.array_append("corners", extra_cutoff))
        ),
        ["source_key"],
    )


def _with_copies(
    df: DataFrame, doc_sizes: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Add the source's sampling plan and a ``copies`` count to each document row (source_key, key, size).

    Duplicate rows share a sampling key and are sampled as a single unit with their combined word count (``words``).
    """
    unit_keys = ["source_key", "key"]
    units = stored(
        doc_sizes.groupBy(*unit_keys).agg(
            F.sum("size").alias("words"), F.count("*").alias("rows")
        )
    )
    duplicates = Lookup(units.filter("rows > 1").drop("rows"), unit_keys)
    with_word_counts = duplicates.join(df).withColumn(
        "words", F.coalesce("words", "size")
    )
    with_plan = _join_plan(
        _build_sampling_plan(units.drop("rows"), config), with_word_counts
    )
    return with_plan.withColumn("copies", F.col("epochs") + _is_sampled().cast("int"))


def mixture_shares(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    quality: Column | None = None,
) -> DataFrame:
    """Return doc_id, size (words), source_size, target, taken (words), source and copies for each row of ``docs``.

    ``quality`` is the sampling weight and defaults to ``prose_quality``. Null, NaN and non-positive values are
    treated as ``MIN_QUALITY``. Documents are never split, and an oversized document does not block later ones, so a
    source deviates from its target by at most half the size of the smallest document that did not fit.

    Null text counts as zero words, and a null source is treated as its own source. Sampling keys are derived from
    the seed, id and text, so results are deterministic and only duplicate rows tie; these are sampled as a single
    unit. Other columns are ignored, and empty input returns no rows.
    """
    doc_sizes = _measure_documents(docs, quality, config)
    with_copies = _with_copies(doc_sizes, doc_sizes, config)
    return with_copies.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    quality: Column | None = None,
) -> DataFrame:
    """Emit one row per copy assigned by ``mixture_shares``, adding or overwriting ``epoch`` with the copy index."""
    keyed_docs = docs.select(
        row_struct(), _source_key(), _word_count(), _sampling_key(quality, config)
    )
    with_copies = _with_copies(
        keyed_docs, _measure_documents(docs, quality, config), config
    )
    exploded = with_copies.select(
        "row", F.posexplode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    )
    return exploded.select(
        F.col("row").withField("epoch", F.col("pos")).alias("row")
    ).select("row.*")
