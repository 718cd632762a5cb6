"""Quality rules with cutoffs calibrated to bound the false rejection rate.

The rules tighten together over a grid of levels, from 0 (nothing is rejected) to `N_LEVELS`. The
grid is fixed in advance, so all labelled documents serve as a holdout set. In every stratum, each
level gets an exact binomial test of "it rejects more than `risk` of the good documents", as in
Learn then Test (Angelopoulos et al., 2021). The error probability is split across the strata
(Bonferroni), and the levels are nested, so they form a fixed-sequence test. All certified levels
are therefore valid simultaneously, and selecting one with the same labels preserves the guarantee.

The guarantee applies to documents that pass the base rule, and assumes that the labelled ones are
a random sample of their stratum. This module uses only built-in Spark expressions.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    create_map,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log1p,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from casewire.llm.corpus import (
    broadcast_if_small,
    let,
    get_temp_column_name,
    verdicts,
    text_or_empty,
    word_ngrams,
    words,
)
from casewire.operators.skew import salted_join
from casewire.workspace.scratch import materialize

N_LEVELS = 100
BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20
_REPEAT_WINDOW = 5


class QualityRule(NamedTuple):
    """Rejects a document whose `value` lies beyond a cutoff between `lenient` and `strict`."""

    name: str
    value: Callable[[Column], Column]
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        return self.lenient + level * (self.strict - self.lenient) / N_LEVELS

    def first_level(self, measures: Column) -> Column:
        """Return the lowest level at which the rule rejects, or `N_LEVELS + 1` if it never does."""
        steps = (
            (self.value(measures) - self.lenient)
            * N_LEVELS
            / (self.strict - self.lenient)
        )
        return least(greatest(floor(steps) + 1, lit(1)), lit(N_LEVELS + 1)).cast("int")


RULES = (
    QualityRule("symbols_per_word", lambda m: m.n_symbols / m.n_words, 1.0, 0.0),
    QualityRule("repeated_line_share", lambda m: m.n_dup_lines / m.n_lines, 1.0, 0.25),
    QualityRule("echoed_word_share", lambda m: m.n_echoes / m.n_words, 1.0, 0.05),
    QualityRule("capital_share", lambda m: m.n_capitals / m.word_chars, 1.0, 0.1),
    QualityRule("letter_share", lambda m: m.n_letters / m.word_chars, 0.0, 0.6),
    QualityRule("long_words", lambda m: m.word_chars / m.n_words, 40.0, 8.0),
    QualityRule("short_words", lambda m: m.word_chars / m.n_words, 1.0, 3.0),
)


def compute_text_measures(text: Column) -> Column:
    """Return a struct of the counts used by the rules; all are 0 for a null or empty text.

    * `n_words`, and code point counts within words: `word_chars`, `n_letters` and `n_capitals`.
    * `n_symbols`: occurrences of the characters `#*$%&|<>`.
    * `n_lines`: non-blank lines, of which `n_dup_lines` duplicate an earlier line.
    * `n_echoes`: words that repeat the previous word.
    * `n_repeat_words`: words covered by any 5-gram that occurs more than once in the text.
    """
    text = text_or_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))

    def compute_counts(parts: Column) -> Column:
        tokens = parts.words
        word_chars = length(concat_ws("", tokens))
        counts = {
            "n_words": size(tokens),
            "word_chars": word_chars,
            "n_letters": word_chars - regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
            "n_lines": size(parts.lines),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_echoes": size(
                F.filter(tokens, lambda word, i: word == get(tokens, i - 1))
            ),
            "n_repeat_words": let(
                word_ngrams(tokens, _REPEAT_WINDOW), _count_repeated_words
            ),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    return let(struct(words(text).alias("words"), lines.alias("lines")), compute_counts)


def fails_base_rule(measures: Column) -> Column:
    """Flag texts with fewer than 10 words, or with over 20% of their words in repeated 5-grams."""
    is_repetitive = (
        100 * measures.n_repeat_words > _MAX_REPEAT_PERCENT * measures.n_words
    )
    return (measures.n_words < _MIN_WORDS) | is_repetitive


def first_rejection(measures: Column, rules: Sequence[QualityRule] = RULES) -> Column:
    """Return a struct of the lowest rejecting `level` (0 for the base rule) and its `rule`."""

    def build_rejection(level: Column, rule_name: str) -> Column:
        return struct(level.alias("level"), lit(rule_name).alias("rule"))

    rejections = array(
        *(build_rejection(rule.first_level(measures), rule.name) for rule in rules)
    )
    base_rejection = build_rejection(lit(0), "base")
    return when(fails_base_rule(measures), base_rejection).otherwise(
        array_min(rejections)
    )


class RiskControl(NamedTuple):
    """Bounds the false rejection rate of all strata by `risk`, with probability `1 - error`.

    Strata with fewer than `min_good` good labelled documents, the null stratum and unseen ones are
    pooled, and the guarantee holds for the pool as a whole. `rejection_cost` is the cost of a false
    rejection relative to that of keeping a bad document.
    """

    stratum: str = "lang"
    risk: float = 0.05
    error: float = 0.05
    min_good: int = 100
    rejection_cost: float = 2.0
    rules: Sequence[QualityRule] = RULES


def judge_quality(
    docs: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Return `doc_id`, the `BASE_MEASURES`, `base_failed`, `kept` and any rejecting `rule` per row.

    A value exactly on a cutoff passes. If the labels certify no level, only the base rule
    applies. Texts are measured once and never shuffled.
    """
    measures = compute_text_measures(col("text")).alias("measures")
    measured = docs.select("doc_id", _stratum(control), measures)
    rejection = first_rejection(col("measures"), control.rules)
    measured = materialize(measured.withColumn("rejection", rejection))
    cutoffs = calibrate(
        measured.select("doc_id", "stratum", "rejection.level"), labels, control
    )
    is_accepted = col("rejection.level") > col("chosen")
    return _with_stratum_level(measured, col("stratum"), cutoffs, "chosen").select(
        "doc_id",
        *(f"measures.{name}" for name in BASE_MEASURES),
        fails_base_rule(col("measures")).alias("base_failed"),
        is_accepted.alias("kept"),
        when(~is_accepted, col("rejection.rule")).alias("rule"),
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Filter `docs` to the rows that `judge_quality` marks as `kept`."""
    level = let(
        compute_text_measures(col("text")),
        lambda m: first_rejection(m, control.rules).level,
    )
    # Make the level non-nullable, or Spark would compute it again to filter out nulls early.
    level = coalesce(level, lit(0))
    labelled = docs.join(
        broadcast_if_small(labels.select("doc_id")), "doc_id", "left_semi"
    )
    holdout = materialize(
        labelled.select("doc_id", _stratum(control), level.alias("level"))
    )
    cutoffs = calibrate(holdout, labels, control)
    level_col = get_temp_column_name(docs, "chosen")
    with_level = _with_stratum_level(docs, _stratum(control), cutoffs, level_col)
    return with_level.where(level > col(level_col)).drop(level_col)


def calibrate(
    doc_levels: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Select each stratum's level from rows of `doc_id`, `stratum` and first rejecting `level`.

    Returns `stratum` (null for the pool), `level`, its `cutoffs` by rule, `n_good`, and the number
    of false rejections the test `tolerated` (-1 if even zero would not be significant). Selects
    the certified level with the lowest cost, taking the median on ties. Each `doc_id` counts once.
    """
    labelled = (
        doc_levels.where("level > 0")
        .groupBy("doc_id")
        .agg(F.min("stratum").alias("stratum"), F.min("level").alias("first"))
        .join(verdicts(labels, "quality"), "doc_id")
    )
    counts = [count_if("quality").alias("good"), count_if(~col("quality")).alias("bad")]
    histogram = materialize(labelled.groupBy("stratum", "first").agg(*counts))
    stratum_sizes = histogram.groupBy("stratum").agg(F.sum("good").alias("size"))
    effective_stratum = when(col("size") >= control.min_good, col("stratum")).alias(
        "stratum"
    )
    is_rejected = col("first") <= col("level")
    level_stats = materialize(
        histogram.join(stratum_sizes, "stratum", "left")
        .select(effective_stratum, "first", "good", "bad")
        .withColumn("level", explode(sequence(lit(0), lit(N_LEVELS))))
        .groupBy("stratum", "level")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(when(is_rejected, col("good")).otherwise(0)).alias("good_rejected"),
            F.sum(when(is_rejected, 0).otherwise(col("bad"))).alias("bad_kept"),
        )
        .groupBy("stratum", "n_good")
        .agg(collect_list(struct("level", "good_rejected", "bad_kept")).alias("steps"))
    )
    error_per_stratum = control.error / max(level_stats.count(), 1)
    tested = level_stats.withColumn(
        "tolerated",
        max_tolerated_failures(col("n_good"), control.risk, error_per_stratum),
    )
    certified = F.filter(
        "steps", lambda s: (s.level == 0) | (s.good_rejected <= tested.tolerated)
    )
    level = let(certified, lambda steps: _min_cost_level(steps, control.rejection_cost))
    cutoff_entries = [
        (lit(rule.name), rule.cutoff(col("level"))) for rule in control.rules
    ]
    cutoffs = when(col("level") > 0, create_map(*sum(cutoff_entries, ()))).alias(
        "cutoffs"
    )
    calibrated = tested.withColumn("level", level)
    return materialize(
        calibrated.select("stratum", "level", cutoffs, "n_good", "tolerated")
    )


def max_tolerated_failures(n: Column, risk: float, error: float) -> Column:
    """Return the largest k with P(Binomial(n, `risk`) <= k) <= `error`, or -1 if there is none.

    With at most k failures, the exact Clopper-Pearson upper bound stays within `risk`. The CDF is
    summed term by term in log space. An `error` below 0.5 ensures that k is below the mean.
    """
    if not (0 < risk < 1 and 0 < error < 0.5):
        raise ValueError("risk must lie between 0 and 1, and error between 0 and 0.5")

    def build_state(log_pmf: Column, log_cdf: Column, max_k: Column) -> Column:
        return struct(
            log_pmf.alias("term"), log_cdf.alias("tail"), max_k.alias("largest")
        )

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc.term + log((n - k) / (k + 1)) + math.log(risk / (1 - risk))
        log_cdf = acc.tail + log1p(exp(log_pmf - acc.tail))
        return build_state(
            log_pmf,
            log_cdf,
            when(acc.tail <= math.log(error), k).otherwise(acc.largest),
        )

    log_pmf_zero = n * math.log1p(-risk)
    initial = build_state(log_pmf_zero, log_pmf_zero, lit(-1).cast("bigint"))
    return aggregate(
        sequence(lit(0).cast("bigint"), floor(n * risk)), initial, add_term
    ).largest


def _min_cost_level(steps: Column, rejection_cost: float) -> Column:
    def cost(step: Column) -> Column:
        return rejection_cost * step.good_rejected + step.bad_kept

    min_cost = array_min(transform(steps, cost))
    tied = let(
        min_cost, lambda c: array_sort(F.filter(steps, lambda s: cost(s) == c).level)
    )
    return let(tied, lambda levels: levels[((size(levels) - 1) / 2).cast("int")])


def _with_stratum_level(
    df: DataFrame, stratum: Column, cutoffs: DataFrame, name: str
) -> DataFrame:
    """Add the level of each row's stratum as column `name`, falling back to the pooled level."""
    pool = cutoffs.where(col("stratum").isNull()).first()
    join_key = get_temp_column_name(df, "stratum")
    levels = cutoffs.select("stratum", "level").toDF(join_key, name)
    joined = salted_join(
        df.withColumn(join_key, stratum), levels, join_key, "left"
    ).drop(join_key)
    return joined.withColumn(name, coalesce(name, lit(pool.level if pool else 0)))


def _stratum(control: RiskControl) -> Column:
    return col(control.stratum).cast("string").alias("stratum")


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by at least one repeated n-gram in `windows`."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_windows, i - 1)
            next_entry = get(sorted_windows, i + 1)
            return (entry.window == prev_entry.window) | (
                entry.window == next_entry.window
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        # `least` skips the null gap before the first window.
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed = transform(
        windows, lambda w, i: struct(w.alias("window"), i.alias("start"))
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    starts = let(sort_array(indexed), find_duplicate_starts)
    return when(has_duplicates, let(starts, count_covered_words)).otherwise(0)
