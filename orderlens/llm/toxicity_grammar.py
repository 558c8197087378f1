"""A weighted grammar for abusive clauses, composed from five small transducers over word tags.

Each accepting path selects one attack (an insult or a threat) and weights it by whether it is targeted, negated or
reported speech. "You are an idiot" has weight 1, "what an idiot" 0.5, "she said you are an idiot" 0.25 and
"you are not an idiot" 0.1. "Kill" is an attack only after an intent word, as in "I will kill you".
"""

from collections.abc import Iterator
from enum import IntEnum, auto
from functools import cache, reduce

from orderlens.llm.transducers import Arc, Transducer


class Tag(IntEnum):
    """The grammar's input tags for words and punctuation, followed by its three output tags."""

    OTHER = 0
    INSULT = auto()
    HARM = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    PAUSE = auto()
    OPEN_QUOTE = auto()
    CLOSE_QUOTE = auto()
    ABUSE = auto()
    THREAT = auto()
    ATTACK = auto()


# English function words by tag. Words are split on apostrophes, so "ll" comes from "I'll" and "t" from "isn't".
FUNCTION_WORDS = {
    Tag.INTENT: "will ll shall gonna going go should must want wanna hope deserve deserves",
    Tag.TARGET: "you your yours yourself yourselves u ur he she they him her them",
    Tag.NEGATION: "not never no nobody neither nor hardly cannot t",
    Tag.REPORT: "said says told tells called calls wrote writes claimed claims quoted reported shouted yelled",
    Tag.PAUSE: "but however although",
}

# Weight of an unambiguous insult. One targeted or two untargeted insults exceed the default toxicity threshold.
INSULT_WEIGHT = 1.6

# English words that can be the head word of an attack, with their initial weights before training.
SEED_WORDS = (
    (
        Tag.INSULT,
        INSULT_WEIGHT,
        """asshole bastard bitch cretin dimwit disgusting dumbass halfwit idiot idiots imbecile jerk loser losers
        moron morons pathetic scum scumbag stupid worthless""",
    ),
    (
        Tag.INSULT,
        1.3,
        "clown coward creep dumb filth fool freak garbage liar trash ugly useless vermin",
    ),
    (
        Tag.HARM,
        2.5,
        "beat burn destroy die hang hurt kill murder punch rape shoot stab strangle",
    ),
)

# Scope of an intent word, target or negation, in tokens.
MAX_TOKEN_DISTANCE = 4

UNTARGETED_WEIGHTS = {Tag.ABUSE: 0.5, Tag.THREAT: 0.05}
NEGATION_DISCOUNT = 0.1
REPORTED_SPEECH_DISCOUNT = 0.25


def _remaining_scope(remaining: int, tag: int, trigger: Tag) -> int:
    """Return the number of tokens left in the latest trigger's scope after consuming `tag`."""
    return MAX_TOKEN_DISTANCE if tag == trigger else max(remaining - 1, 0)


def _insult_arcs(picked: bool, tag: int) -> Iterator[Arc[bool]]:
    """Optionally tag one insult as `ABUSE`."""
    yield tag, 1.0, picked
    if tag == Tag.INSULT and not picked:
        yield Tag.ABUSE, 1.0, True


def _threat_arcs(state: tuple[bool, int], tag: int) -> Iterator[Arc[tuple[bool, int]]]:
    """Tag a harm word in the scope of an intent word as `THREAT`, on paths without an `ABUSE` tag."""
    picked, intent_scope = state
    if picked:
        if tag != Tag.ABUSE:
            yield tag, 1.0, state
    elif tag == Tag.ABUSE:
        yield tag, 1.0, (True, 0)
    else:
        yield tag, 1.0, (False, _remaining_scope(intent_scope, tag, Tag.INTENT))
        if tag == Tag.HARM and intent_scope:
            yield Tag.THREAT, 1.0, (True, 0)


def _target_arcs(
    state: tuple[int, float], tag: int
) -> Iterator[Arc[tuple[int, float]]]:
    """Discount an attack with no preceding target, and reverse the discount if a target follows within scope."""
    scope, discount = state
    if tag in UNTARGETED_WEIGHTS:
        yield (
            (Tag.ATTACK, 1.0, (0, 1.0))
            if scope
            else (
                Tag.ATTACK,
                UNTARGETED_WEIGHTS[tag],
                (MAX_TOKEN_DISTANCE, UNTARGETED_WEIGHTS[tag]),
            )
        )
    elif tag == Tag.TARGET:
        yield tag, 1 / discount, (MAX_TOKEN_DISTANCE, 1.0)
    else:
        yield tag, 1.0, (scope - 1, discount) if scope > 1 else (0, 1.0)


def _negation_arcs(denied: int, tag: int) -> Iterator[Arc[int]]:
    """Discount an attack in the scope of a negation. A `PAUSE` ends the scope."""
    weight = NEGATION_DISCOUNT if denied and tag == Tag.ATTACK else 1.0
    yield tag, weight, (
        0 if tag == Tag.PAUSE else _remaining_scope(denied, tag, Tag.NEGATION)
    )


def _reported_speech_arcs(inside: bool, tag: int) -> Iterator[Arc[bool]]:
    """Discount an attack after a reporting verb or an opening quote, up to the next closing quote."""
    weight = REPORTED_SPEECH_DISCOUNT if inside and tag == Tag.ATTACK else 1.0
    yield tag, weight, tag in (Tag.REPORT, Tag.OPEN_QUOTE) or (
        inside and tag != Tag.CLOSE_QUOTE
    )


@cache
def clause_grammar() -> Transducer:
    """Build the transducer that reads a clause's tags and emits exactly one `ATTACK` per accepting path."""
    stages = (
        Transducer.from_rule(len(Tag), False, _insult_arcs),
        Transducer.from_rule(
            len(Tag), (False, 0), _threat_arcs, is_final=lambda state: state[0]
        ),
        Transducer.from_rule(len(Tag), (0, 1.0), _target_arcs),
        Transducer.from_rule(len(Tag), 0, _negation_arcs),
        Transducer.from_rule(len(Tag), False, _reported_speech_arcs),
    )
    return reduce(Transducer.compose, stages)
