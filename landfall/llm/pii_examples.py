"""Generate training examples for unlabelled corpora by injecting synthetic PII and hard negatives into their text."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from itertools import cycle, islice

from landfall.llm.pii_features import LEXICON
from landfall.llm.pii_patterns import Span

Example = tuple[str, list[Span]]

_KIND_OF_SLOT = {
    "first": "person",
    "last": "person",
    "initial": "person",
    "user": "username",
    "login": "username",
}

# Each group pairs templates for a first mention with templates for repeat mentions without a cue. A slot is filled from
# the lexicon class of the same name or with a random word, and follows the capitalisation of the slot name.
_MENTION_TEMPLATES = (
    (
        (
            "{Title}. {First} {Last}",
            "{Title} {First} {Last}",
            "{Title}. {Initial}. {Last}",
            "{Title}. {Last}",
            "{Naming} {First} {Last},",
            "{naming} {First} {Initial}. {Last}",
            "{Naming}: {First} {Last}",
            "{Naming}: {Initial}. {Last}",
            "{Naming},\n{First} {Last}",
            "{First} {Last} {speech}",
            "{first}.{last}@{word}.example",
            "{last}@{word}.example",
        ),
        (
            "{Last}",
            "{word}. {Last}",
            "{word}. {Thing} {Last}",
            "({Last})",
            "{LAST}",
            "{Last}'s",
        ),
    ),
    (
        (
            "{Account}: {user}",
            "{account} {user}",
            "{account}={user}",
            "@{user}",
            "{user}@{word}.example",
        ),
        ("{user}", "({user})", "{word}, {user}"),
    ),
    (("{Account}: {login}", "@{login}"), ("@{login}",)),
    (
        (
            "{Word} {Thing}",
            "{Word} {Other} {Thing}",
            "{Word}-{Thing}",
            "{word}: {Thing}",
            "{Thing} {speech}",
            "{naming}. {Thing}",
            "{account}. {Thing}",
            "{account}, {Thing}",
            "{speech} {Thing}",
            "{speech}. {Thing}",
            "{common} {Thing}",
            "{Letter} {Thing}",
            "{WORD} {THING}",
            "{Thing} {Thing} {Thing}",
            "({Word}) ({Thing})",
            "({WORD}) ({THING}) ({LETTER})",
        ),
        ("{Thing}", "{word}. {Thing}", "{Word} {Thing}", "{THING}"),
    ),
    (
        (
            "{title} {word}",
            "{title}. {word}",
            "{naming} {word}",
            "{naming}: {word}",
            "{naming}, {word}",
            "{Naming} {Common},",
            "{account} {word}",
            "{account}: {number}",
            "{word} {speech}",
            "{Common} {speech}",
            "{common}@{word}.example",
            "{word}: {code}",
            "({code}) ({COMMON}) ({Common})",
        ),
        ("{code}", "{number}", "({code})"),
    ),
)


def generate_synthetic_examples(
    base_texts: Sequence[str], n_examples: int, seed: int
) -> list[Example]:
    """Generate examples by inserting mentions from each template group at random positions in ``base_texts``."""
    rng = random.Random(seed)
    return [
        _inject_mentions(base_text, rng)
        for base_text in islice(cycle(base_texts or [""]), n_examples)
    ]


def _inject_mentions(base_text: str, rng: random.Random) -> Example:
    phrases = [[(word, None)] for word in base_text.split(" ")]
    for first_mentions, repeat_mentions in _MENTION_TEMPLATES:
        values = _generate_slot_values(rng)
        for template in [
            rng.choice(first_mentions),
            *rng.choices(repeat_mentions, k=rng.choice([0, 0, 1, 2, 4])),
        ]:
            phrases.insert(
                rng.randint(0, len(phrases)),
                _fill_template(f"{{other}} {template} {{other}}", values),
            )
    text, spans = "", []
    for phrase in phrases:
        for part, kind in [*phrase, (" ", None)]:
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(part)))
            text += part
    return text, spans


def _generate_slot_values(rng: random.Random) -> dict[str, str]:
    def generate_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))

    number = str(rng.randrange(1000))
    words = {
        slot: generate_word()
        for slot in ("first", "last", "login", "word", "other", "thing")
    }
    letters = {slot: generate_word()[0] for slot in ("initial", "letter")}
    cues = {name: rng.choice(phrases) for name, phrases in LEXICON.items()}
    return (
        words
        | letters
        | cues
        | {
            "number": number,
            "user": generate_word() + number,
            "code": generate_word() + number,
        }
    )


def _fill_template(
    template: str, values: dict[str, str]
) -> list[tuple[str, str | None]]:
    """Fill the slots in ``template`` and return its parts as ``(text, PII kind or None)`` pairs."""
    parts = []
    for literal, slot in re.findall(r"([^{]*)\{(\w+)\}", template):
        value = values[slot.lower()]
        cased = (
            value.upper()
            if slot.isupper()
            else value.capitalize() if slot.istitle() else value
        )
        parts += [(literal, None), (cased, _KIND_OF_SLOT.get(slot.lower()))]
    return parts
