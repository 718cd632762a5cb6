"""Score text toxicity by matching clauses with a weighted finite-state grammar.

Each text is prefiltered to candidate lines, which are then tokenized. The lexicon maps each token
to a symbol class, and the composed grammar runs on lines containing a term with nonzero strength.
The score is 1 - exp(-W), where W is the total weight of the matched clauses. No shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from casewire.llm.abuse_lexicon import ENGLISH_LEXICON, Lexicon, tokenize
from casewire.llm.arrays import iter_bounded_slices, flatten_lists
from casewire.llm.clause_grammar import CLAUSE_ENDS, HIT_SYMBOLS, Symbol, abuse_grammar
from casewire.llm.suspect_lines import suspect_lines

DEFAULT_THRESHOLD = 0.3

_TOKENS_PER_SLICE = 1 << 19


def toxicity(text: Column, lexicon: Lexicon = ENGLISH_LEXICON) -> Column:
    """Return a struct of `score` (0 to 1) and `n_clauses` matched, both 0 for null or empty text."""
    scorer = _ClauseScorer(lexicon)

    def score_clauses(token_lists: pa.Array) -> pa.Array:
        totals = np.zeros(len(token_lists))
        n_clauses = np.zeros(len(token_lists), np.int64)
        for row_slice in iter_bounded_slices(token_lists, _TOKENS_PER_SLICE):
            row_indices, weights = scorer.matched_clauses(token_lists[row_slice])
            np.add.at(totals[row_slice], row_indices, weights)
            np.add.at(n_clauses[row_slice], row_indices, 1)
        return pa.StructArray.from_arrays(
            [1 - np.exp(-totals), n_clauses], ["score", "n_clauses"]
        )

    # Use the same UDF type as `tokenize` so that both run in the same Python worker.
    @arrow_udf("struct<score: double, n_clauses: bigint>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(score_clauses, batches)

    return score_batches(tokenize(text, suspect_lines(lexicon)))


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_LEXICON,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add `score`, `predicted` (1 if `score >= threshold`, else 0) and `n_clauses` to each row."""
    result = toxicity(col("text"), lexicon)
    predicted = (result.score >= threshold).cast("int")
    return docs.withColumns(
        {"score": result.score, "predicted": predicted, "n_clauses": result.n_clauses}
    )


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_LEXICON,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`."""
    return docs.where(toxicity(col("text"), lexicon).score < threshold)


class _ClauseScorer:
    """The grammar and lexicon lookup arrays, serialized to the executors for scoring."""

    def __init__(self, lexicon: Lexicon):
        self._grammar = abuse_grammar()
        self._terms = pa.array(list(lexicon), pa.string())
        self._stem_lengths = {len(term) - 1 for term in lexicon if term.endswith("*")}
        # The last entry is the fallback for out-of-vocabulary words.
        self._symbols = np.array(
            [*(e.symbol for e in lexicon.values()), Symbol.WORD], np.uint8
        )
        self._strengths = np.array([*(e.strength for e in lexicon.values()), 0.0])

    def matched_clauses(
        self, token_lists: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and weight of each matched clause."""
        tokens, offsets = flatten_lists(token_lists)
        encoded = tokens.dictionary_encode()
        entry_indices = self._entries(encoded.dictionary)[encoded.indices.to_numpy()]
        symbols = self._symbols[entry_indices]
        strengths = self._strengths[entry_indices]

        line_ids = _assign_run_ids(symbols == Symbol.BREAK)
        candidate_indices = np.flatnonzero(np.bincount(line_ids, strengths)[line_ids])
        outputs, weights = self._grammar.run(symbols[candidate_indices])
        is_end = np.isin(outputs, CLAUSE_ENDS)
        hit_weights = (
            np.isin(outputs, HIT_SYMBOLS) * weights * strengths[candidate_indices]
        )
        clause_weights = (
            np.bincount(_assign_run_ids(is_end), hit_weights) * weights[is_end]
        )
        is_match = clause_weights > 0
        return (
            np.searchsorted(offsets, candidate_indices[is_end][is_match], "right") - 1,
            clause_weights[is_match],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        words = words.cast(pa.string())
        stems = (
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words, 0, length), "*", ""
            )
            for length in sorted(self._stem_lengths, reverse=True)
        )
        matches = [pc.index_in(terms, self._terms) for terms in (words, *stems)]
        return pc.coalesce(*matches).fill_null(len(self._terms)).to_numpy()


def _assign_run_ids(is_run_end: np.ndarray) -> np.ndarray:
    """Assign each element a zero-based run id; `is_run_end` marks the last element of each run."""
    return np.cumsum(is_run_end) - is_run_end
