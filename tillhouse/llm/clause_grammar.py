"""A weighted finite-state grammar for scoring abusive clauses.

A lexicon maps words to symbols. A cascade of five transducers, composed into a single transition table, then
rewrites the symbols. Weights multiply along the cascade. A clause's score is the total weight of the arcs that emit
``ABUSE``, times the weight of its final arc. The same word therefore has full weight in "you are an idiot", but very
little in "you are no idiot" or "she said he is an idiot".
"""

import re
from collections.abc import Callable, Hashable, Mapping
from enum import IntEnum, auto
from typing import NamedTuple

import ahocorasick


class Symbol(IntEnum):
    """The role of a word or punctuation token in a clause."""

    WORD = auto()
    INSULT = auto()
    COPULA = auto()
    HARM = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    END = auto()
    ABUSE = auto()


# Built-in lexicon, available without training: English plus a few German, French and Spanish words.
VOCABULARY = {
    Symbol.INSULT: "idiot idiots moron morons imbecile stupid dumb fool jerk loser losers scum dummkopf crétin idiota",
    Symbol.COPULA: "are is such bist seid ist êtes est eres sois",
    Symbol.HARM: "kill hurt beat punch stab shoot strangle destroy töte töten schlage tuer frapper matar golpear",
    Symbol.INTENT: "will shall gonna going i'll we'll werde werden vais allons voy vamos",
    Symbol.TARGET: "you you're your yourself he he's him she she's her they they're them dich euch toi vous tú usted",
    Symbol.NEGATION: "not no never nobody isn't aren't wasn't don't doesn't won't wouldn't nicht kein pas jamais nunca",
    Symbol.REPORT: "said says wrote writes called calls claimed quoted told according sagte schrieb dit écrit dijo",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.PAUSE: ", but aber mais pero",
}

_SYMBOL_BY_WORD = {
    word: symbol for symbol, words in VOCABULARY.items() for word in words.split()
}
_TOKEN = re.compile(r"""\w+(?:'\w+)?|[,"“”„«»]""")
_CLAUSE = re.compile(r"[^.!?;\n]+")
_STOP = re.compile(r"[.!?;]+")
_QUOTATION = re.compile(r"""["“„«][^"“”„«»\n]*["“”»]""")

Arc = tuple[Hashable, Symbol, float]


class Transducer(NamedTuple):
    """A deterministic transducer: ``step`` maps a state and a symbol to the next state, an output and a weight."""

    start: Hashable
    step: Callable[[Hashable, Symbol], Arc]


def _target_step(is_aimed: bool, symbol: Symbol) -> Arc:
    """Double the weight of a clause that refers to a person."""
    if symbol is Symbol.END:
        return False, symbol, 2.0 if is_aimed else 1.0
    return is_aimed or symbol is Symbol.TARGET, symbol, 1.0


def _insult_step(primed_for: int, symbol: Symbol) -> Arc:
    """Emit ``ABUSE`` for an insult, with a higher weight if it closely follows a copula or another insult."""
    if symbol is Symbol.INSULT:
        return 3, Symbol.ABUSE, 1.5 if primed_for else 1.0
    return 3 if symbol is Symbol.COPULA else max(primed_for - 1, 0), symbol, 1.0


def _threat_step(state: tuple[int, int], symbol: Symbol) -> Arc:
    """Emit ``ABUSE`` when a person is the object of a harm verb, with a higher weight after an intent marker."""
    intent_window, harm_window = state
    if symbol is Symbol.TARGET and harm_window:
        return (0, 0), Symbol.ABUSE, 3.0 if intent_window else 1.0
    intent_window = 5 if symbol is Symbol.INTENT else max(intent_window - 1, 0)
    return (
        (intent_window, 2 if symbol is Symbol.HARM else max(harm_window - 1, 0)),
        symbol,
        1.0,
    )


def _negation_step(denied_for: int, symbol: Symbol) -> Arc:
    """Heavily downweight abuse in the four tokens after a negation. A pause or second negation ends the scope."""
    if symbol in (Symbol.NEGATION, Symbol.PAUSE):
        return 4 if symbol is Symbol.NEGATION and not denied_for else 0, symbol, 1.0
    return (
        max(denied_for - 1, 0),
        symbol,
        0.05 if denied_for and symbol is Symbol.ABUSE else 1.0,
    )


def _reported_speech_step(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Downweight abuse in quotation marks or after a reporting verb, since it is not the author's own."""
    is_reported, is_quoted = state
    weight = 0.15 if symbol is Symbol.ABUSE and (is_reported or is_quoted) else 1.0
    return (
        (is_reported or symbol is Symbol.REPORT, is_quoted != (symbol is Symbol.QUOTE)),
        symbol,
        weight,
    )


CASCADE = (
    Transducer(False, _target_step),
    Transducer(0, _insult_step),
    Transducer((0, 0), _threat_step),
    Transducer(0, _negation_step),
    Transducer((False, False), _reported_speech_step),
)


def compose(transducers: tuple[Transducer, ...]) -> list[dict[Symbol, Arc]]:
    """Compose the transducers in order into a transition table of reachable states. The start state is 0."""
    states = [tuple(transducer.start for transducer in transducers)]
    state_ids, transitions = {states[0]: 0}, []
    while len(transitions) < len(states):
        arcs = {}
        for symbol in Symbol:
            next_state, output, weight = (), symbol, 1.0
            for transducer, state in zip(transducers, states[len(transitions)]):
                state, output, factor = transducer.step(state, output)
                next_state = (*next_state, state)
                weight = weight * factor
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs[symbol] = state_ids[next_state], output, weight
        transitions.append(arcs)
    return transitions


def _split_clauses(text: str) -> list[str]:
    """Split text into clauses, prepending an opening quote to any clause that starts inside a quotation."""
    return _CLAUSE.findall(
        _QUOTATION.sub(lambda quotation: _STOP.sub(r'\g<0>"', quotation[0]), text)
    )


class ClauseGrammar:
    """Clause scorer that uses the composed cascade and extends the lexicon with ``insults`` weighted from 0 to 1.

    An entry with a trailing space matches a whole word, and any other matches a prefix. The longest match is used.
    """

    def __init__(self, insults: Mapping[str, float]):
        self._arcs = compose(CASCADE)
        self._insults = {
            f"{word} ": 1.0 for word in VOCABULARY[Symbol.INSULT].split()
        } | dict(insults)
        self._triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry in (*self._insults, *VOCABULARY[Symbol.HARM].split()):
            self._triggers.add_word(entry.rstrip())
        self._triggers.make_automaton()

    def clause_scores(self, text: str) -> list[float]:
        """Return the score of each abusive clause. Clauses with no insult or harm verb cannot score and are skipped."""
        text = text.lower().replace("’", "'")
        if not self._is_triggered(text):
            return []
        scores = (
            self._score(clause)
            for clause in _split_clauses(text)
            if self._is_triggered(clause)
        )
        return [score for score in scores if score > 0]

    def _is_triggered(self, text: str) -> bool:
        return next(self._triggers.iter(text), None) is not None

    def _read(self, word: str) -> tuple[Symbol, float]:
        symbol = _SYMBOL_BY_WORD.get(word, Symbol.WORD)
        if symbol in (Symbol.WORD, Symbol.INSULT):
            for length in range(self._triggers.longest_prefix(word) + 1, 1, -1):
                if (weight := self._insults.get(f"{word} "[:length])) is not None:
                    return Symbol.INSULT, weight
        return symbol, 1.0

    def _score(self, clause: str) -> float:
        state, total = 0, 0.0
        for symbol, token_weight in map(self._read, _TOKEN.findall(clause)):
            state, output, arc_weight = self._arcs[state][symbol]
            if output is Symbol.ABUSE:
                total += token_weight * arc_weight
        return total * self._arcs[state][Symbol.END][2]
