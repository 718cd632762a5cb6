"""A weighted finite-state grammar of abusive clauses.

Five small deterministic transducers each handle one construction. Each reads a symbol, emits a
symbol for the next transducer and contributes a weight. They compose into one transducer whose arc
weights are the products of theirs. On an arc that emits `ABUSE` or `MENACE` the weight scales that
word's strength, and on an arc that ends a clause it scales the whole clause.
"""

from collections.abc import Callable, Hashable
from enum import IntEnum
from functools import cache, reduce
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np


class Symbol(IntEnum):
    """Token classes. `ABUSE` and `MENACE` are emitted only by transducers."""

    WORD = 0
    LINK = 1
    BOOSTER = 2
    INSULT = 3
    SLIGHT = 4
    VIOLENCE = 5
    FATE = 6
    INTENT = 7
    JOINER = 8
    TARGET = 9
    SPEAKER = 10
    NEGATOR = 11
    REPORTER = 12
    QUOTE = 13
    PAUSE = 14
    STOP = 15
    BREAK = 16
    ABUSE = 17
    MENACE = 18


HIT_SYMBOLS = (Symbol.ABUSE, Symbol.MENACE)
# A line with none of these scores zero: threats need a target, and slights a target or a booster.
TRIGGER_SYMBOLS = (Symbol.INSULT, Symbol.ABUSE, Symbol.TARGET, Symbol.BOOSTER)
CLAUSE_ENDS = (Symbol.STOP, Symbol.BREAK)
_PHRASE_ENDS = (Symbol.PAUSE, Symbol.QUOTE, *CLAUSE_ENDS)

# Number of words in a cue's scope, excluding articles and copulas.
_SCOPE_TOKENS = 3
# Weight of each construction.
_BOOSTED_WEIGHT = 1.3
_TARGETED_WEIGHT = 2.5
_NO_TARGET_WEIGHT = 0.0
_NO_INTENT_WEIGHT = 0.1
_NEGATED_WEIGHT = 0.05
_QUOTED_WEIGHT = 0.5
_REPORTED_WEIGHT = 0.08

Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A start state and a transition function from (state, input) to (next state, output, weight)."""

    start: Hashable
    arc: Callable[[Any, Symbol], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of `first` to `second`."""
    first_arc = cache(first.arc)
    second_arc = cache(second.arc)

    def transition(states: tuple, symbol: Symbol) -> Arc:
        first_state, first_output, first_weight = first_arc(states[0], symbol)
        second_state, output, second_weight = second_arc(states[1], first_output)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), transition)


class ArcTable:
    """Transition tables for a transducer's reachable states, indexed by state and input symbol."""

    def __init__(self, transducer: Transducer):
        state_ids = {transducer.start: 0}
        states = [transducer.start]
        arcs = []
        for state in states:
            for symbol in Symbol:
                next_state, output, weight = transducer.arc(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs.append((state_ids[next_state], output, weight))
        tables = (np.array(column).reshape(len(states), -1) for column in zip(*arcs))
        next_states, outputs, self._weights = tables
        self._next_states = next_states.tolist()
        self._outputs = outputs.astype(np.uint8)

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer on `symbols` and return the output and weight of each arc taken."""
        table = self._next_states
        path = accumulate(
            symbols.tolist(), lambda state, symbol: table[state][symbol], initial=0
        )
        states = np.fromiter(path, np.int64, len(symbols))
        return self._outputs[states, symbols], self._weights[states, symbols]


def _insult_transition(boosted: bool, symbol: Symbol) -> Arc:
    """Emit `ABUSE` for insults. After a booster or insult, include slights and raise the weight."""
    if symbol is Symbol.INSULT or (symbol is Symbol.SLIGHT and boosted):
        return True, Symbol.ABUSE, _BOOSTED_WEIGHT if boosted else 1.0
    if symbol is Symbol.BOOSTER:
        return True, Symbol.LINK, 1.0
    return False, symbol, 1.0


class _IntentState(NamedTuple):
    reach: int = 1
    stated: bool = False


def _threat_transition(state: _IntentState, symbol: Symbol) -> Arc:
    """Emit `MENACE` for violence, at full weight after an intent cue or as an opening imperative.

    Intent carries over to a coordinated verb ("will find you and kill you"). Passives require
    explicit intent ("should be shot"), since they otherwise just report an event.
    """
    if symbol in _PHRASE_ENDS:
        return _IntentState(), symbol, 1.0
    if symbol is Symbol.INTENT:
        return _IntentState(_SCOPE_TOKENS, True), Symbol.LINK, 1.0
    if symbol is Symbol.JOINER and state.stated:
        return _IntentState(1, True), Symbol.WORD, 1.0
    if symbol is Symbol.VIOLENCE or (
        symbol is Symbol.FATE and state.reach == _SCOPE_TOKENS
    ):
        return (
            state._replace(reach=0),
            Symbol.MENACE,
            1.0 if state.reach else _NO_INTENT_WEIGHT,
        )
    return state._replace(reach=_decrement_scope(state.reach, symbol)), symbol, 1.0


class _ReportedSpeechState(NamedTuple):
    reported: bool = False
    quoted: bool = False
    opened_by_quote: bool = False
    after_speaker: bool = False


def _reported_speech_transition(state: _ReportedSpeechState, symbol: Symbol) -> Arc:
    """Downweight speech attributed to someone else, but not first-person reports ("I said").

    A quotation is treated as a single clause.
    """
    is_first_person = state.after_speaker
    state = state._replace(after_speaker=symbol is Symbol.SPEAKER)
    if symbol is Symbol.STOP and state.quoted:
        return state, Symbol.PAUSE, 1.0
    if symbol in CLAUSE_ENDS:
        has_trailing_attribution = state.opened_by_quote and state.reported
        return (
            _ReportedSpeechState(),
            symbol,
            _REPORTED_WEIGHT / _QUOTED_WEIGHT if has_trailing_attribution else 1.0,
        )
    if symbol is Symbol.QUOTE and state.quoted:
        return state._replace(quoted=False, reported=False), symbol, 1.0
    if symbol is Symbol.QUOTE:
        opened_by_quote = state.opened_by_quote or not state.reported
        return _ReportedSpeechState(state.reported, True, opened_by_quote), symbol, 1.0
    if symbol is Symbol.REPORTER:
        return (
            state._replace(reported=state.reported or not is_first_person),
            Symbol.WORD,
            1.0,
        )
    return (
        state,
        symbol,
        _REPORTED_WEIGHT if state.reported else _QUOTED_WEIGHT if state.quoted else 1.0,
    )


class _NegationState(NamedTuple):
    reach: int = 0
    after_negator: bool = False


def _negation_transition(state: _NegationState, symbol: Symbol) -> Arc:
    """Downweight hits and slights within a negator's scope in the same phrase.

    A negator directly before a target starts a retort or question ("aren't you") and is ignored.
    """
    if symbol is Symbol.NEGATOR:
        return _NegationState(_SCOPE_TOKENS, True), Symbol.LINK, 1.0
    if symbol is Symbol.TARGET and state.after_negator:
        return _NegationState(), symbol, 1.0
    if symbol in (*HIT_SYMBOLS, Symbol.SLIGHT):
        return (
            _NegationState(state.reach),
            symbol,
            _NEGATED_WEIGHT if state.reach else 1.0,
        )
    return _NegationState(_decrement_scope(state.reach, symbol)), symbol, 1.0


class _TargetState(NamedTuple):
    reach: int = 0
    after_hit: bool = False
    clause_weight: float = _NO_TARGET_WEIGHT


def _target_transition(state: _TargetState, symbol: Symbol) -> Arc:
    """Upweight clauses with abuse near a target. Slights and threats count only with a target."""
    if symbol in CLAUSE_ENDS:
        return _TargetState(), symbol, state.clause_weight
    if symbol is Symbol.TARGET:
        return (
            _TargetState(
                _SCOPE_TOKENS,
                False,
                _TARGETED_WEIGHT if state.after_hit else state.clause_weight,
            ),
            symbol,
            1.0,
        )
    if symbol is Symbol.SLIGHT:
        symbol = Symbol.ABUSE if state.reach == _SCOPE_TOKENS else Symbol.WORD
    if symbol in HIT_SYMBOLS:
        weight = (
            _TARGETED_WEIGHT
            if state.reach
            else 1.0 if symbol is Symbol.ABUSE else _NO_TARGET_WEIGHT
        )
        return (
            _TargetState(state.reach, True, max(weight, state.clause_weight)),
            symbol,
            1.0,
        )
    after_hit = state.after_hit and symbol is Symbol.LINK
    return (
        _TargetState(
            _decrement_scope(state.reach, symbol), after_hit, state.clause_weight
        ),
        symbol,
        1.0,
    )


def _decrement_scope(remaining_scope: int, symbol: Symbol) -> int:
    if symbol in _PHRASE_ENDS:
        return 0
    return remaining_scope if symbol is Symbol.LINK else max(remaining_scope - 1, 0)


# A line break resets every transducer to its start state.
TRANSDUCERS = (
    Transducer(False, _insult_transition),
    Transducer(_IntentState(), _threat_transition),
    Transducer(_ReportedSpeechState(), _reported_speech_transition),
    Transducer(_NegationState(), _negation_transition),
    Transducer(_TargetState(), _target_transition),
)


@cache
def abuse_grammar() -> ArcTable:
    """Compose `TRANSDUCERS` into a single `ArcTable`."""
    return ArcTable(reduce(compose, TRANSDUCERS))
