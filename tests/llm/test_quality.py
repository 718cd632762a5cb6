"""Test quality metrics against a Python reference and cutoffs against exact binomial sums.

All low-quality text is synthetic.
"""

import random
from collections import Counter
from fractions import Fraction
from math import comb

from pyspark.sql.functions import avg, col, lit

from casewire.llm import plans, quality
from casewire.llm.corpus import read_documents, read_labels
from casewire.llm.quality import (
    N_LEVELS,
    RiskControl,
    calibrate,
    drop_low_quality,
    judge_quality,
)
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_ROWS,
    ascii_words,
    make_corpus,
    generate_prose,
    read_sample_rows,
)
from tests.support import evaluate, make_df, sort_records, physical_plan, rows


def reference_metrics(text):
    words = ascii_words(text)
    lines = [line for line in (text or "").split("\n") if ascii_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def run_calibration(spark, records, **settings):
    """Calibrate on (stratum, first rejecting level, quality) records."""
    indexed = list(enumerate(records))
    holdout_rows = [(n, stratum, level) for n, (stratum, level, _) in indexed]
    labels = make_df(spark, LABELS_SCHEMA, [(n, record[2]) for n, record in indexed])
    holdout = make_df(spark, "doc_id bigint, stratum string, level int", holdout_rows)
    return calibrate(holdout, labels, RiskControl(**settings))


def test_metrics_match_reference(spark, sample_dir):
    at_threshold = f"a b c d e {generate_prose(1, 40)} a b c d e"
    texts = [
        "a a a a a a",
        "x\n \nx\nx\r\n \nx",
        at_threshold,
        at_threshold + " a b c d e",
    ]
    records = [*EDGE_CASE_ROWS, *enumerate(texts, 5000), *read_sample_rows(sample_dir)]
    verdicts = judge_quality(
        make_corpus(spark, records, clashing=True), make_df(spark, LABELS_SCHEMA, [])
    )
    actual = rows(verdicts, "doc_id", *quality.BASE_MEASURES, "base_failed")
    assert actual == sort_records(
        (doc_id, *reference_metrics(text)) for doc_id, text in records
    )
    assert verdicts.where("kept = base_failed").count() == 0


def test_max_tolerated_failures_matches_exact_binomial(spark):
    def exact_max_failures(n):
        risk, tail = Fraction(1, 20), 0
        for k in range(n + 1):
            tail += comb(n, k) * risk**k * (1 - risk) ** (n - k)
            if tail > Fraction(1, 100):
                return k - 1

    sizes = [0, 1, 89, 90, 129, 130, 1000, 3000]
    actual = evaluate(
        spark, lambda n: quality.max_tolerated_failures(n, 0.05, 0.01), sizes, "bigint"
    )
    assert actual == list(map(exact_max_failures, sizes)) and actual[2:4] == [-1, 0]


def test_risk_bound_holds_per_stratum_with_zero_rejection_cost(spark):
    rng = random.Random(3)
    # Level L rejects exactly L% of good documents, and the objective always favors a higher level.
    good = [(f"s{n % 40}", rng.randint(1, N_LEVELS), 1) for n in range(20_000)]
    bad = [(f"s{n}", level, 0) for n in range(40) for level in range(1, N_LEVELS + 1)]
    cutoffs = run_calibration(spark, good + bad, risk=0.2, rejection_cost=0.0)
    levels = [level for [level] in rows(cutoffs, "level")]
    assert len(levels) == 40 and 10 <= min(levels) and max(levels) <= 20


def test_more_strata_require_more_labels_and_small_strata_are_pooled(spark):
    def make_stratum(name, n_good):
        return [(name, N_LEVELS + 1, 1)] * n_good + [(name, 40, 0)]

    single_cutoff = run_calibration(spark, make_stratum("a", 60), min_good=50)
    assert rows(single_cutoff, "stratum", "level", "tolerated") == [("a", 70, 0)]
    records = make_stratum("a", 60) + make_stratum("b", 40) + make_stratum(None, 40)
    assert rows(
        run_calibration(spark, records, min_good=50), "stratum", "level", "n_good"
    ) == [
        (None, 70, 80),
        ("a", 0, 60),
    ]


def test_low_quality_texts_fail_expected_rule_and_filter_matches_verdicts(spark):
    def make_bad_texts(seed):
        words = generate_prose(seed, 60).split()
        return {
            "symbols_per_word": " | ".join(words),
            "capital_share": " ".join(words).upper(),
            "echoed_word_share": " ".join(word for word in words for _ in range(3)),
        }

    texts = [generate_prose(n, 60) for n in range(120)] + [*make_bad_texts(0).values()]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(100 + n, int(n < 120)) for n in range(len(texts))] + [(6,)],
    )
    unlabelled = [(None, text, "unseen") for text in make_bad_texts(1).values()]
    docs = make_corpus(
        spark, [*enumerate(texts, 100), *unlabelled, *EDGE_CASE_ROWS], clashing=True
    )
    verdicts = judge_quality(docs, labels)
    null_id_rules = rows(verdicts.where("doc_id IS NULL"), "rule")
    assert null_id_rules == [(None,), *((rule,) for rule in sorted(make_bad_texts(1)))]
    filtered = drop_low_quality(docs, labels)
    assert filtered.columns == docs.columns
    assert rows(filtered, "doc_id", "kept") == rows(
        verdicts.where("kept"), "doc_id", lit("own")
    )


def test_empty_corpus_returns_no_rows(spark):
    empty_docs = make_corpus(spark, [])
    labels = make_df(spark, LABELS_SCHEMA, [(1, 1)])
    assert (
        rows(judge_quality(empty_docs, labels))
        == rows(drop_low_quality(empty_docs, labels))
        == []
    )


def test_cutoffs_generalize_to_held_out_labels(spark, sample_dir):
    labels = read_labels(spark, sample_dir)
    is_held_out = col("doc_id") % 3 == 0
    verdicts = judge_quality(
        read_documents(spark, sample_dir), labels.where(~is_held_out)
    )
    held_out = verdicts.where("NOT base_failed").join(
        labels.where(is_held_out), "doc_id"
    )
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1


def test_physical_plans_contain_no_python_udfs(spark, sample_dir, monkeypatch):
    captured, materialize = [], quality.materialize
    monkeypatch.setattr(
        quality, "materialize", lambda df: captured.append(df) or materialize(df)
    )
    result = plans.quality_verdicts(spark, sample_dir)
    for plan in map(physical_plan, [*captured, result]):
        assert "Python" not in plan and "Arrow" not in plan
