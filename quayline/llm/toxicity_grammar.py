"""A grammar of toxic clauses, composed of five weighted finite-state transducers.

A clause is read as a sequence of word classes. Each path through the grammar selects one insult or
threat and multiplies weights for its context: whether it has a target, is negated, or is reported
speech. The clause's score is the weight of its best path, or 0 if no path matches.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, reduce

# Word classes. INSULT and HARM words also have a strength.
WORD = "word"
INSULT = "insult"
HARM = "harm"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"

# Output symbols that the first two transducers emit for the word a path selects.
ABUSE, THREAT = "abuse", "threat"

# Clause weight multipliers.
AIMED = 2.0
STACKED = 1.25
NEGATED = 0.1
REPORTED = 0.2
UNINTENDED, UNAIMED_THREAT = 0.4, 0.1

# Number of following words in the scope of an intent, target or negation word.
CONTEXT_WINDOW = 4

# Seed lexicon for each class in English, German, French and Spanish, one language per line.
WORDS_BY_CLASS = {
    INSULT: """
        asshole bastard bitch cretin dumbass idiot imbecile jerk moron scumbag stupid
        arschloch dummkopf mistkerl trottel vollidiot
        abruti connard crétin imbécile salaud
        cabrón estúpido gilipollas idiota imbécil""",
    HARM: """
        hurt kill murder punch shoot stab strangle
        erschießen töte töten umbringen verprügeln
        étrangler frapper tuer tuerai
        golpear matar mataré matarte""",
    INTENT: """
        going gonna i'll shall should we'll will
        werde werden
        allons vais
        vamos voy""",
    TARGET: """
        he he's her him she she's them they they're you you're your yourself
        dich dir du euch ihr
        te toi tu vous
        eres tú usted ustedes""",
    NEGATION: """
        aren't can't didn't doesn't don't isn't never no nobody not wasn't won't wouldn't
        kein keine nicht nie niemals
        jamais n'es n'est ne pas
        jamás nunca""",
    REPORT: """
        called claimed claims quoted said says shouted told wrote
        nannte sagt sagte schrieb
        déclaré dit écrit traité
        dice dijo escribió llamó""",
    QUOTE: '" “ ” „ « »',
}

# (next state, output symbol, weight)
Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A weighted FST: ``arcs`` gives a state's transitions on a symbol, ``final`` its final weight."""

    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which reads this transducer's output. States are built lazily."""

        @cache
        def arcs(state: tuple, symbol: str) -> list[Arc]:
            return [
                ((left_state, right_state), output, left_weight * right_weight)
                for left_state, intermediate, left_weight in self.arcs(state[0], symbol)
                for right_state, output, right_weight in other.arcs(
                    state[1], intermediate
                )
            ]

        @cache
        def final(state: tuple) -> float:
            return self.final(state[0]) * other.final(state[1])

        return Transducer((self.start, other.start), arcs, final)


def _insult_arcs(after_insult: bool, symbol: str) -> Iterator[Arc]:
    """Allow any insult to be selected, with a higher weight if it directly follows another."""
    if symbol == INSULT:
        yield True, ABUSE, STACKED if after_insult else 1.0
    yield symbol == INSULT, WORD if symbol == INSULT else symbol, 1.0


def _threat_arcs(intent: int, symbol: str) -> Iterator[Arc]:
    """Allow any harm word to be selected, discounted unless in the scope of an intent word."""
    next_intent = CONTEXT_WINDOW if symbol == INTENT else max(intent - 1, 0)
    if symbol == HARM:
        yield next_intent, THREAT, 1.0 if intent else UNINTENDED
    yield next_intent, WORD if symbol in (HARM, INTENT) else symbol, 1.0


def _target_arcs(state: tuple[str | None, int, bool], symbol: str) -> Iterator[Arc]:
    """Accept exactly one selected word, and track whether a target is shortly before or after."""
    selected, reach, has_target = state
    if symbol in (ABUSE, THREAT):
        if selected is None:
            yield (symbol, CONTEXT_WINDOW // 2, reach > 0), symbol, 1.0
    elif symbol == TARGET:
        yield (
            (selected, 0, has_target or reach > 0)
            if selected
            else (None, CONTEXT_WINDOW, False)
        ), WORD, 1.0
    else:
        yield (selected, max(reach - 1, 0), has_target), symbol, 1.0


def _target_final(state: tuple[str | None, int, bool]) -> float:
    selected, _, has_target = state
    return (
        AIMED
        if has_target
        else {ABUSE: 1.0, THREAT: UNAIMED_THREAT, None: 0.0}[selected]
    )


def _negation_arcs(reach: int, symbol: str) -> Iterator[Arc]:
    """Discount a selected word in the scope of a negation."""
    if symbol == NEGATION:
        yield CONTEXT_WINDOW, WORD, 1.0
    else:
        yield max(reach - 1, 0), symbol, (
            NEGATED if reach and symbol in (ABUSE, THREAT) else 1.0
        )


def _report_arcs(state: tuple[bool, bool], symbol: str) -> Iterator[Arc]:
    """Discount a selected word that follows a reporting verb or is inside quotes."""
    reported, quoted = state
    weight = REPORTED if (reported or quoted) and symbol in (ABUSE, THREAT) else 1.0
    yield (reported or symbol == REPORT, quoted != (symbol == QUOTE)), symbol, weight


GRAMMAR = reduce(
    Transducer.then,
    [
        Transducer(False, _insult_arcs),
        Transducer(0, _threat_arcs),
        Transducer((None, 0, False), _target_arcs, _target_final),
        Transducer(0, _negation_arcs),
        Transducer((False, False), _report_arcs),
    ],
)


def clause_weight(words: Iterable[tuple[str, float]]) -> float:
    """Return a clause's best (Viterbi) path weight, given each word's class and strength."""
    state_weights = {GRAMMAR.start: 1.0}
    for symbol, strength in words:
        next_weights: dict[Hashable, float] = {}
        for state, path_weight in state_weights.items():
            for next_state, output, weight in GRAMMAR.arcs(state, symbol):
                weight *= (
                    path_weight * strength if output in (ABUSE, THREAT) else path_weight
                )
                next_weights[next_state] = max(
                    weight, next_weights.get(next_state, 0.0)
                )
        state_weights = next_weights
    return max(weight * GRAMMAR.final(state) for state, weight in state_weights.items())
