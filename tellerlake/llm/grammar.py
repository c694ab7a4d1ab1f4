"""A grammar for detecting abusive language, composed from five weighted finite-state transducers.

Each transducer reads and emits one tag per word. The first two rewrite the tags that complete an
insult or a threat; the other three leave tags unchanged and weight those matches by their context.
Composition multiplies the weights and yields a single transducer with one transition per word.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce

# Input tags that a lexicon assigns to words and punctuation.
PLAIN = "plain"
RUDE = "rude"
INTENSIFIER = "intensifier"
HARM = "harm"
INTENT = "intent"
PERSON = "person"
NEGATION = "negation"
CONTRAST = "contrast"
REPORT = "report"
QUOTE = "quote"
CLAUSE_END = "clause_end"
LINE_END = "line_end"
# Output tags that the grammar emits on a match.
INSULT = "insult"
THREAT = "threat"

MATCH_TAGS = (INSULT, THREAT)
END_TAGS = (CLAUSE_END, LINE_END)
TAGS = (
    PLAIN,
    RUDE,
    INTENSIFIER,
    HARM,
    INTENT,
    PERSON,
    NEGATION,
    CONTRAST,
    REPORT,
    QUOTE,
    *END_TAGS,
    *MATCH_TAGS,
)

# Maps (state, input tag) to (next state, output tag, weight).
TransitionFn = Callable[[Hashable, str], tuple[Hashable, str, float]]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer. ``arcs[state][tag]`` holds a transition, and 0 is the start state."""

    arcs: list[dict[str, tuple[int, str, float]]]

    @classmethod
    def build(cls, start_state: Hashable, transition: TransitionFn) -> Transducer:
        """Build the transition table for all states reachable from ``start_state``."""
        states = [start_state]
        state_ids = {start_state: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for tag in TAGS:
                next_state, output_tag, weight = transition(state, tag)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1][tag] = (state_ids[next_state], output_tag, weight)
        return cls(arcs)

    def compose(self, other: Transducer) -> Transducer:
        """Return the transducer that feeds this one's output into ``other``."""

        def transition(
            states: tuple[int, int], tag: str
        ) -> tuple[tuple[int, int], str, float]:
            self_state, intermediate_tag, self_weight = self.arcs[states[0]][tag]
            other_state, output_tag, other_weight = other.arcs[states[1]][
                intermediate_tag
            ]
            return (self_state, other_state), output_tag, self_weight * other_weight

        return Transducer.build((0, 0), transition)


def abuse_grammar() -> Transducer:
    """Compose all five transducers into one."""
    return reduce(
        Transducer.compose,
        [
            build_insult_transducer(),
            build_threat_transducer(),
            build_target_transducer(),
            build_negation_transducer(),
            build_reported_speech_transducer(),
        ],
    )


def build_insult_transducer(intensified_weight: float = 1.5) -> Transducer:
    """Tag rude words as insults, upweighted after an intensifier ("utter idiot") or another rude word."""

    def transition(is_intensified: bool, tag: str) -> tuple[bool, str, float]:
        if tag == RUDE:
            return True, INSULT, intensified_weight if is_intensified else 1.0
        return tag == INTENSIFIER, tag, 1.0

    return Transducer.build(False, transition)


def build_threat_transducer(
    intent_weight: float = 3.0, scope_size: int = 4
) -> Transducer:
    """Tag harm to a person as a threat, upweighted by intent. Matches "will kill you" but not "kill the job"."""

    def transition(
        state: tuple[int, float], tag: str
    ) -> tuple[tuple[int, float], str, float]:
        intent_scope, pending_weight = state
        if pending_weight and tag == PERSON:
            return (0, 0.0), THREAT, pending_weight
        if tag == HARM:
            return (0, intent_weight if intent_scope else 1.0), tag, 1.0
        return (
            (_update_remaining_scope(intent_scope, tag, INTENT, scope_size), 0.0),
            tag,
            1.0,
        )

    return Transducer.build((0, 0.0), transition)


def build_target_transducer(weight: float = 2.0, scope_size: int = 5) -> Transducer:
    """Upweight insults that closely follow a reference to a person, e.g. "you are an idiot"."""
    return _build_scope_transducer(PERSON, scope_size, (INSULT,), weight)


def build_negation_transducer(weight: float = 0.05, scope_size: int = 4) -> Transducer:
    """Downweight matches that closely follow a negation, e.g. "you are not an idiot"."""
    return _build_scope_transducer(NEGATION, scope_size, MATCH_TAGS, weight)


def build_reported_speech_transducer(weight: float = 0.1) -> Transducer:
    """Downweight matches in quotes or after a reporting verb in the same clause. Open quotes close at line end."""

    def transition(
        state: tuple[bool, bool], tag: str
    ) -> tuple[tuple[bool, bool], str, float]:
        is_quoted, is_reported = state
        next_state = (
            tag != LINE_END and is_quoted != (tag == QUOTE),
            tag == REPORT or is_reported and not _closes_scope(tag),
        )
        return (
            next_state,
            tag,
            weight if tag in MATCH_TAGS and (is_quoted or is_reported) else 1.0,
        )

    return Transducer.build((False, False), transition)


def _build_scope_transducer(
    cue: str, scope_size: int, affected_tags: tuple[str, ...], weight: float
) -> Transducer:
    """Apply ``weight`` to ``affected_tags`` within the ``scope_size`` words that follow a cue."""
    return Transducer.build(
        0,
        lambda remaining, tag: (
            _update_remaining_scope(remaining, tag, cue, scope_size),
            tag,
            weight if remaining and tag in affected_tags else 1.0,
        ),
    )


def _update_remaining_scope(remaining: int, tag: str, cue: str, scope_size: int) -> int:
    if tag == cue:
        return scope_size
    return 0 if _closes_scope(tag) else max(remaining - 1, 0)


def _closes_scope(tag: str) -> bool:
    return tag == CONTRAST or tag in END_TAGS
