"""Prefilter that selects the lines the clause grammar could match, before tokenization.

Tokenization is expensive, and most lines contain no abuse. Arrow's regex engine matches many terms
in a single pass over a line, whereas Spark's would try each term in turn at every word.
"""

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casewire.llm.abuse_lexicon import LexiconEntry, Lexicon, LineFilter
from casewire.llm.arrays import iter_bounded_slices, flatten_lists, list_array
from casewire.llm.clause_grammar import TRIGGER_SYMBOLS, Symbol

_BYTES_PER_SLICE = 1 << 22
# Arrow has a fixed memory budget per pattern, and matching slows down once it is exceeded.
_TERM_BYTES_PER_PATTERN = 10_000
# Each pattern needs a pass over the text, so many more would cost as much as tokenization.
_MAX_TERM_BYTES = 10 * _TERM_BYTES_PER_PATTERN


def suspect_lines(lexicon: Lexicon) -> LineFilter | None:
    """Build a score-preserving filter keeping lines that may contain an abusive term and a trigger.

    Returns None if the lexicon is too large to search for, or allows clauses to span lines.
    """
    abusive_terms = [term for term, entry in lexicon.items() if entry.strength]
    trigger_terms = [
        term for term, entry in lexicon.items() if entry.symbol in TRIGGER_SYMBOLS
    ]
    too_large = (
        max(_count_bytes(abusive_terms), _count_bytes(trigger_terms)) > _MAX_TERM_BYTES
    )
    if too_large or lexicon.get("\n") != LexiconEntry(Symbol.BREAK):
        return None
    pattern_groups = [
        _build_search_patterns(abusive_terms),
        _build_search_patterns(trigger_terms),
    ]

    def keep_suspect_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_bounded_slices(texts, _BYTES_PER_SLICE):
                yield _filter_matching_lines(texts[row_slice], pattern_groups)

    return keep_suspect_lines


def _filter_matching_lines(
    texts: pa.Array, pattern_groups: list[list[str]]
) -> pa.Array:
    """Filter each text to the lines that match at least one pattern from every group."""
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    for patterns in pattern_groups:
        match_masks = [pc.match_substring_regex(lines, pattern) for pattern in patterns]
        match_indices = np.flatnonzero(reduce(pc.or_, match_masks))
        lines, offsets = lines.take(match_indices), np.searchsorted(
            match_indices, offsets
        )
    return pc.binary_join(list_array(lines, offsets), pa.scalar("\n", lines.type))


def _build_search_patterns(terms: list[str]) -> list[str]:
    """Split `terms` across enough `_build_terms_pattern` regexes to keep matching fast."""
    n_patterns = _count_bytes(terms) // _TERM_BYTES_PER_PATTERN + 1
    return [
        _build_terms_pattern(sorted(terms[start::n_patterns]))
        for start in range(n_patterns)
    ]


def _build_terms_pattern(terms: list[str]) -> str:
    """Build a regex matching every line with one of `terms` as a token, with few false positives.

    An alphabetic token is never adjacent to another letter. A token with digits or punctuation can
    be, so it is matched anywhere in the line.
    """
    words, stems, substrings = [], [], []
    for term in terms:
        prefix = term.removesuffix("*")
        if term.isalpha():
            words.append(term)
        elif prefix.isalpha():
            stems.append(prefix)
        else:
            substrings.append(re.escape(prefix))
    word_or_stem = "|".join([f"(?:{'|'.join(words)})(?:[^a-z]|$)", *stems])
    return "|".join([f"(?:^|[^a-z])(?:{word_or_stem})", *substrings])


def _count_bytes(terms: list[str]) -> int:
    return sum(len(term.encode()) for term in terms)
