"""A weighted finite-state grammar for detecting abusive clauses.

A clause is a sequence of word classes terminated by `END`. Five small transducers each apply one
rewrite, and their composition replaces the final symbol of an abusive clause with the name of the
matched pattern. The path weight is the confidence score.
"""

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

WORD_CLASSES = WORD, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
END = len(WORD_CLASSES)
_DENIED, _AIMED_END = "denied", "aimed end"

NEGATION_SCOPE = 3
# A single untargeted term scores below 0.5 because it may be meant literally.
PATTERN_WEIGHTS = {
    "threat": 0.95,
    "aimed insult": 0.9,
    "heaped insults": 0.8,
    "insult": 0.48,
    "denied insult": 0.1,
}
REPORTED_FACTOR = 0.3

Arc = tuple[Hashable, Hashable, float]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer whose `step` maps (state, symbol) to (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, Hashable], Arc]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with `other`, which consumes this transducer's output. Weights are multiplied."""

        def step(states, symbol):
            self_state, intermediate, self_weight = self.step(states[0], symbol)
            other_state, output, other_weight = other.step(states[1], intermediate)
            return (self_state, other_state), output, self_weight * other_weight

        return Transducer((self.start, other.start), step)


class Grammar:
    """A cascade of transducers compiled into one transition table over their reachable states."""

    def __init__(self, *transducers: Transducer) -> None:
        composed = reduce(Transducer.then, transducers)
        states = [composed.start]
        self.arcs: list[list[Arc]] = []
        for state in states:
            arcs = [composed.step(state, symbol) for symbol in (*WORD_CLASSES, END)]
            states += dict.fromkeys(
                target for target, _, _ in arcs if target not in states
            )
            self.arcs.append(
                [(states.index(target), out, weight) for target, out, weight in arcs]
            )

    def match(self, clause: Iterable[int]) -> tuple[str, float] | None:
        """Return the pattern and weight for a clause's word classes, or None if not abusive."""
        state, path_weight = 0, 1.0
        for symbol in (*clause, END):
            state, output, weight = self.arcs[state][symbol]
            path_weight *= weight
        return None if output in (END, _AIMED_END) else (output, path_weight)


def abuse_grammar() -> Grammar:
    """Compose the negation, target, threat, insult and reported speech transducers, in order."""
    return Grammar(
        Transducer(0, _negation_transition),
        Transducer(False, _target_transition),
        Transducer(False, _threat_transition),
        Transducer(None, _insult_transition),
        Transducer(None, _reported_speech_transition),
    )


def _negation_transition(scope: int, symbol) -> Arc:
    """Within a negation's scope, mark insults as negated and treat threats as ordinary words."""
    if symbol == NEGATION:
        return NEGATION_SCOPE, WORD, 1.0
    if scope:
        return scope - 1, {INSULT: _DENIED, THREAT: WORD}.get(symbol, symbol), 1.0
    return 0, symbol, 1.0


def _target_transition(has_target: bool, symbol) -> Arc:
    """Rewrite `END` to `_AIMED_END` if the clause contains a target."""
    return (
        has_target or symbol == TARGET,
        _AIMED_END if has_target and symbol == END else symbol,
        1.0,
    )


def _threat_transition(has_violent_verb: bool, symbol) -> Arc:
    """Emit a threat only if the clause contains both a violent verb and a target."""
    if has_violent_verb and symbol == _AIMED_END:
        return False, "threat", PATTERN_WEIGHTS["threat"]
    return has_violent_verb or symbol == THREAT, symbol, 1.0


def _insult_transition(pattern: str | None, symbol) -> Arc:
    """Track the strongest insult pattern so far and emit its name at the end of the clause."""
    has_insult = pattern in ("insult", "heaped insults")
    if symbol == INSULT:
        return "heaped insults" if has_insult else "insult", symbol, 1.0
    if symbol == _DENIED:
        return pattern or "denied insult", symbol, 1.0
    if pattern and symbol in (END, _AIMED_END):
        name = "aimed insult" if has_insult and symbol == _AIMED_END else pattern
        return None, name, PATTERN_WEIGHTS[name]
    return pattern, symbol, 1.0


def _reported_speech_transition(is_reported: bool | None, symbol) -> Arc:
    """Downweight abuse that begins after a reporting verb, as it is attributed to someone else."""
    if is_reported is None and symbol in (REPORT, INSULT, THREAT):
        return symbol == REPORT, symbol, 1.0
    if is_reported and symbol in PATTERN_WEIGHTS:
        return None, f"reported {symbol}", REPORTED_FACTOR
    return is_reported, symbol, 1.0
