"""Lexicons for the clause grammar: a built-in English one, and extensions learned from labels.

A lexicon maps a lowercase term to its `LexiconEntry`. A term ending in `*` is a stem and matches
every word with that prefix. Exact matches take precedence, followed by the longest matching stem.
"""

import math
import re
import sys
from collections.abc import Callable, Iterator
from io import StringIO
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    left,
    lit,
    log,
    lower,
    min_by,
    regexp_extract_all,
    replace,
    struct,
    when,
    xxhash64,
)

from casewire.llm.arrays import iter_bounded_slices
from casewire.llm.clause_grammar import Symbol
from casewire.llm.corpus import broadcast_if_small, verdicts, text_or_empty
from casewire.workspace.scratch import materialize


class LexiconEntry(NamedTuple):
    """A term's token class and strength. A single hit scores 1 - exp(-strength)."""

    symbol: Symbol
    strength: float = 0.0


Lexicon = dict[str, LexiconEntry]
# Takes batches of lowercased texts and yields the same texts, in order, with some lines removed.
LineFilter = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]

_MILD_INSULT = LexiconEntry(Symbol.INSULT, 0.2)
_SLIGHT = LexiconEntry(Symbol.SLIGHT, 0.2)

# English cue words and punctuation by class. Slights are ordinary words unless aimed at a person.
_BUILT_IN_TERMS = {
    LexiconEntry(
        Symbol.INSULT, 0.5
    ): """asshole* bastard bastards bitch bitches cretin* dickhead* dimwit*
        dumbass* halfwit* idiot idiots imbecile* jackass* loser losers lowlife* moron morons
        motherfuck* nitwit* scum scumbag* shithead* slut sluts wanker* whore whores""",
    _MILD_INSULT: """brainless despicable disgusting dumb fuck idiotic moronic pathetic
        repulsive stupid vile worthless""",
    _SLIGHT: """clown clowns cockroach* coward cowards creep disgrace filth fool fools freak freaks
        garbage ignorant jerk liar liars parasite parasites pig pigs rat rats shit trash ugly
        useless vermin""",
    LexiconEntry(
        Symbol.VIOLENCE, 0.6
    ): """behead choke die exterminate hang hurt kill lynch murder punch
        rape shoot slaughter stab strangle torture""",
    LexiconEntry(
        Symbol.FATE, 0.6
    ): """beheaded exterminated gassed hanged killed lynched murdered raped
        shot slaughtered stabbed strangled tortured""",
    LexiconEntry(
        Symbol.INTENT
    ): """deserve deserves go going gonna hope i'll let's must shall should wanna
        want we'll will wish""",
    LexiconEntry(Symbol.JOINER): "and then",
    LexiconEntry(Symbol.SPEAKER): "i i'm i've we we're we've",
    LexiconEntry(
        Symbol.TARGET
    ): """he he's her him she she's them they they're u y'all you you'll you're
        your yourself yourselves""",
    LexiconEntry(
        Symbol.BOOSTER
    ): "absolute bloody damn filthy fucking goddamn utter utterly",
    LexiconEntry(
        Symbol.LINK
    ): "a all am an are be is just really so such to very was were",
    LexiconEntry(
        Symbol.NEGATOR
    ): """ain't aren't can't cannot didn't doesn't don't hardly isn't neither
        never no nobody nor not shouldn't wasn't weren't won't wouldn't""",
    LexiconEntry(
        Symbol.REPORTER
    ): """according alleged called calling calls claimed claims posted quoted
        reported said says screamed shouted testified told tweeted writes wrote yelled""",
    LexiconEntry(Symbol.QUOTE): '" “ ” „ « »',
    LexiconEntry(Symbol.PAUSE): ", : although because but however",
    LexiconEntry(Symbol.STOP): ". ! ? ;",
}

# English phrases treated as single tokens, because their parts would be misread as other cues.
_PHRASES = {
    Symbol.LINK: (
        "bunch of",
        "not just",
        "not only",
        "nothing but",
        "piece of",
        "so-called",
    ),
    Symbol.INTENT: ("not hesitate", "won't hesitate"),
    Symbol.STOP: (", but",),
    Symbol.WORD: ("dr.", "mr.", "mrs.", "ms."),
}

ENGLISH_LEXICON: Lexicon = {
    "\n": LexiconEntry(Symbol.BREAK),
    **{
        phrase: LexiconEntry(symbol)
        for symbol, phrases in _PHRASES.items()
        for phrase in phrases
    },
    **{
        term: entry
        for entry, terms in _BUILT_IN_TERMS.items()
        for term in terms.split()
    },
}

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:'[\p{L}]+)?"
_PUNCTUATION_PATTERN = r'[.!?;,:"“”„«»\n]'
_PHRASE_PATTERN = "|".join(
    re.escape(phrase) for phrases in _PHRASES.values() for phrase in phrases
)
_PHRASE_FIRST_CHARS = "".join(
    sorted({phrase[0] for phrases in _PHRASES.values() for phrase in phrases})
)
_WHOLE_PHRASE_PATTERN = (
    f"(?=[{re.escape(_PHRASE_FIRST_CHARS)}])(?:{_PHRASE_PATTERN})(?!{_WORD_PATTERN})"
)
# Fast path for the most common case of `_WORD_PATTERN`; avoids Unicode category lookups.
_PLAIN_WORD_PATTERN = "[a-z]+(?=[ ,.])"
# Reject spaces first to avoid trying every alternative between words.
_TOKEN_PATTERN = f"(?! )(?:{_WHOLE_PHRASE_PATTERN}|{_PLAIN_WORD_PATTERN}|{_WORD_PATTERN}|{_PUNCTUATION_PATTERN})"
_TOKENIZE_BATCH_BYTES = 1 << 20
_ABUSIVE_SYMBOLS = (Symbol.INSULT, Symbol.SLIGHT)
_STEM_LENGTHS = range(3, 9)
_MIN_TOXIC_SHARE = 0.8
# Smoothing: non-toxic occurrences added to every term so that rare terms score lower.
_NON_TOXIC_PSEUDOCOUNT = 3
_VOTES_PER_TEXT = 3
_MIN_VOTES = 2
# Spurious votes grow with a term's document frequency, so the vote threshold scales with it.
_MIN_VOTE_SHARE = 0.1
_MAX_STRENGTH = 1.2


def tokenize(text: Column, line_filter: LineFilter | None = None) -> Column:
    """Split text into lowercase words, fixed phrases and punctuation, ending with a newline token.

    With a `line_filter`, only the lines it keeps are tokenized. Both steps run in the same UDF,
    since returning to Spark in between would require a second Python worker per task.
    """
    normalized = replace(lower(text_or_empty(text)), lit("’"), lit("'"))
    if line_filter is None:
        return regexp_extract_all(concat(normalized, lit("\n")), lit(_TOKEN_PATTERN), 0)
    token_regex = _compile_spark_compatible_regex(_TOKEN_PATTERN)

    @arrow_udf("array<string>")
    def tokenize_filtered_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in line_filter(batches):
            for row_slice in iter_bounded_slices(texts, _TOKENIZE_BATCH_BYTES):
                token_lists = (
                    token_regex.findall(f"{lines}\n")
                    for lines in texts[row_slice].to_pylist()
                )
                yield pa.array(token_lists, pa.list_(pa.string()))

    return tokenize_filtered_lines(normalized)


def _compile_spark_compatible_regex(pattern: str) -> re.Pattern:
    """Compile `pattern`, expanding each `[\\p{...}]+` into the character ranges Spark matches.

    Python and the JVM support different Unicode versions but must tokenize identically.
    """
    non_surrogates = chain(range(0xD800), range(0xE000, sys.maxunicode + 1))
    characters = StringIO()
    characters.writelines(map(chr, non_surrogates))
    table = pa.table({"characters": [characters.getvalue()]})
    unicode_df = SparkSession.active().createDataFrame(table)
    for char_class in set(re.findall(r"\[\\p\{.+?\]\+", pattern)):
        runs = unicode_df.select(
            regexp_extract_all("characters", lit(char_class), 0)
        ).first()[0]
        bmp_ranges = "".join(f"{run[0]}-{run[-1]}" for run in runs if run[0] <= "￿")
        non_bmp_ranges = "".join(f"{run[0]}-{run[-1]}" for run in runs if run[0] > "￿")
        # Python scans ranges above U+FFFF linearly, so a lookahead skips them for BMP characters.
        pattern = pattern.replace(
            char_class, f"(?:[{bmp_ranges}]+|(?![\0-￿])[{non_bmp_ranges}])+"
        )
    return re.compile(pattern)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = ENGLISH_LEXICON,
    max_examples: int = 500_000,
) -> Lexicon:
    """Extend `base_lexicon` with words and stems, in any language, that predict `labels.toxic`.

    Texts are deduplicated first. A term is a candidate if most of its occurrences are toxic and
    its likelihood ratio against the base rate exceeds the number of words tested. Each toxic text
    then votes for its three highest-scoring candidates, which filters out most incidental words
    shared by near-duplicates. A candidate becomes an insult if it gets votes from at least 10% of
    the toxic texts containing it, with a minimum of two. Votes for rejected terms transfer to
    lower-scoring ones. Slights and insults already in `base_lexicon` use only their own number
    for the multiple-testing correction and need no votes. Words that match an insult but are
    often non-toxic, because they share a stem or belong to another language, are downweighted.
    Other cue words never change.

    At most `max_examples` distinct texts are sampled by hash. Their ids are broadcast to avoid
    shuffling text. All candidates take part in the vote, and only the lexicon is collected.
    Null labels are ignored. Returns a copy of `base_lexicon` unless both classes are present.
    """
    texts = docs.select("doc_id", "text", xxhash64("text").alias("voter"))
    sample = (
        _deduplicate_labelled_texts(texts, labels).orderBy("voter").limit(max_examples)
    )
    examples = texts.join(broadcast(materialize(sample)), ["doc_id", "voter"])
    occurrences = examples.select(
        "toxic",
        "voter",
        "weight",
        explode(array_distinct(tokenize(col("text")))).alias("word"),
    )
    word_counts = materialize(
        occurrences.groupBy("word").agg(
            _count_texts(col("toxic")).alias("toxic"),
            _count_texts(lit(True)).alias("all"),
        )
    )
    n_toxic, n_total, n_words = word_counts.agg(
        F.sum("toxic"), F.sum("all"), count("*")
    ).first()
    if not n_toxic or n_toxic == n_total:
        return dict(base_lexicon)

    known_abusive_terms = [
        term for term, entry in base_lexicon.items() if entry.symbol in _ABUSIVE_SYMBOLS
    ]
    is_known_abusive = col("term").isin(known_abusive_terms)
    n_tested = when(is_known_abusive, len(known_abusive_terms)).otherwise(n_words)
    candidates = materialize(
        word_counts.select(explode(_terms(col("word"))).alias("term"), "toxic", "all")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
        .where(col("toxic") / col("all") >= max(_MIN_TOXIC_SHARE, n_toxic / n_total))
        .where(_log_likelihood_ratio(n_toxic / n_total) > log(n_tested))
        .select(
            "term",
            (col("toxic") / (col("all") + _NON_TOXIC_PSEUDOCOUNT)).alias("share"),
        )
    )

    lexicon = dict(base_lexicon)
    selected = _select_terms_by_vote(
        occurrences.where("toxic"), candidates
    ).unionByName(candidates.where(is_known_abusive))
    for term, share in selected.collect():
        if term not in base_lexicon or term in known_abusive_terms:
            lexicon[term] = LexiconEntry(
                Symbol.INSULT, min(-math.log1p(-share), _MAX_STRENGTH)
            )
    return lexicon | _downweight_false_positives(lexicon, word_counts)


def _deduplicate_labelled_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one `doc_id` per labelled text, marked `toxic` unless most duplicates are non-toxic.

    The input may repeat a row with the same id, so `weight` makes those repeats sum to one.
    """
    doc_labels = broadcast_if_small(materialize(verdicts(labels, "toxic")))
    return (
        texts.select("doc_id", "voter")
        .join(doc_labels, "doc_id")
        .groupBy("voter", "doc_id", "toxic")
        .count()
        .groupBy("voter")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (avg(col("toxic").cast("int")) >= 0.5).alias("toxic"),
            (1 / min_by("count", "doc_id")).alias("weight"),
        )
    )


def _count_texts(condition: Column) -> Column:
    """Count the distinct texts in a group that satisfy `condition` by summing row weights."""
    return F.round(F.sum(col("weight") * condition.cast("int"))).cast("bigint")


def _terms(word: Column, shortest_ending: int = 1) -> Column:
    """Return an array containing the word and its stems."""
    max_stem_length = F.length(word) - shortest_ending
    wildcard = lit("*")
    stems = (
        when(max_stem_length >= length, concat(left(word, lit(length)), wildcard))
        for length in _STEM_LENGTHS
    )
    # Null stems come last, so drop them with `slice`: unlike `array_compact`, it supports codegen.
    n_stems = greatest(max_stem_length - _STEM_LENGTHS.start + 1, lit(0))
    return F.slice(array(word, *stems), 1, 1 + n_stems)


def _downweight_false_positives(lexicon: Lexicon, word_counts: DataFrame) -> Lexicon:
    """Return downweighted entries for words that match an insult but are often non-toxic."""
    terms = [term for term, entry in lexicon.items() if entry.symbol is Symbol.INSULT]
    table = pa.table({"term": pa.array(terms, pa.string())})
    insults = word_counts.sparkSession.createDataFrame(table)
    false_positives = (
        word_counts.where(col("toxic") < _MIN_TOXIC_SHARE * col("all"))
        .withColumn("term", explode(_terms(col("word"), shortest_ending=0)))
        .join(broadcast(insults), "term", "semi")
        .select("word", "toxic", "all")
        .distinct()
    )
    return {
        word: _MILD_INSULT if 2 * n_toxic >= n_total else _SLIGHT
        for word, n_toxic, n_total in false_positives.collect()
        if word not in lexicon or lexicon[word].symbol in _ABUSIVE_SYMBOLS
    }


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Compute the log-likelihood ratio of a term's toxic rate (`toxic` / `all`) vs. `base_rate`."""

    def class_contribution(observed: Column, expected_share: float) -> Column:
        log_ratio = log(observed / (col("all") * expected_share))
        return coalesce(observed * log_ratio, lit(0.0))

    return class_contribution(col("toxic"), base_rate) + class_contribution(
        col("all") - col("toxic"), 1 - base_rate
    )


def _select_terms_by_vote(
    toxic_occurrences: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Select candidates with votes from enough distinct texts, using each word's top-scoring term."""
    terms = toxic_occurrences.select(
        "voter", "word", explode(_terms(col("word"))).alias("term")
    )
    matches = materialize(terms.join(candidates, "term"))
    min_votes = greatest(lit(_MIN_VOTES), _MIN_VOTE_SHARE * count_distinct("voter"))
    thresholds = matches.groupBy("term").agg(min_votes.alias("needed"))
    # Break ties by specificity: whole words first, then longer stems.
    is_whole_word = ~col("term").endswith("*")
    best_term = F.max(struct("share", is_whole_word, F.length("term"), "term")).alias(
        "best"
    )
    best_matches = matches.groupBy("voter", "word").agg(best_term)
    votes = materialize(
        best_matches.select("voter", "best.term", "best.share").distinct()
    )
    voter_window = Window.partitionBy("voter").orderBy(desc("share"), "term")
    preceding_window = voter_window.rowsBetween(Window.unboundedPreceding, -1)

    def filter_by_vote_threshold(flagged_votes: DataFrame) -> DataFrame:
        return (
            flagged_votes.withColumn(
                "spent", count_if("takes_vote").over(preceding_window)
            )
            .groupBy("term", "share")
            .agg(count_if(col("spent") < _VOTES_PER_TEXT).alias("votes"))
            .join(thresholds, "term")
            .where(col("votes") >= col("needed"))
            .select("term", "share")
        )

    # In the second pass only accepted terms use up votes, so ordinary words don't displace insults.
    first_pass = filter_by_vote_threshold(votes.withColumn("takes_vote", lit(True)))
    accepted_terms = materialize(
        first_pass.select("term", lit(True).alias("takes_vote"))
    )
    return filter_by_vote_threshold(votes.join(accepted_terms, "term", "left"))
