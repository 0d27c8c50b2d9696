"""Regex rules for PII detection, and synthetic values for training a tagger on formats the rules miss."""

import random
import re
import string
from collections.abc import Callable
from typing import NamedTuple

from tallyhouse.llm.span_tagger import Span


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(value: str) -> bool:
    digits = list(map(int, reversed(_extract_digits(value))))
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _has_valid_octets(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


class PatternRule(NamedTuple):
    """A PII rule that captures matches in group 1 of `pattern`. Only runs on texts containing a character of `clue`.

    Any other alternatives in the pattern consume text in which no match can start. This keeps the search linear
    and avoids retrying the match at every word or character of plain prose.
    """

    kind: str
    clue: str
    pattern: str
    has_form: Callable[[str], bool] = bool
    has_checksum: Callable[[str], bool] = bool


RULES = (
    PatternRule(
        "email",
        "@",
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+)|[^@]*[^@A-Za-z0-9._%+-]|[A-Za-z0-9._%+-]+",
    ),
    PatternRule(
        "ip",
        string.digits,
        r"([0-9]++(?:\.[0-9]++){3})|[0-9]+[^0-9]*|[^0-9]+",
        _has_valid_octets,
    ),
    PatternRule(
        "card",
        string.digits,
        r"([0-9](?:[ -]?[0-9])+)",
        lambda value: 14 <= len(_extract_digits(value)) <= 19,
        _passes_luhn,
    ),
    PatternRule(
        "phone",
        "+",
        r"(\+[0-9][ ().0-9-]+[0-9])",
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
)
BASE_KINDS = tuple(rule.kind for rule in RULES)

# Templates for synthetic values: 9 is a digit, B a number up to 255, H a hex digit, W a word, T a top-level domain and
# K a random alphanumeric string.
PERSONAL_DATA_FORMATS = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.99@W9.W.T",
        "W_W9@W-W.T",
        "W [at] W [dot] T",
        "W(at)W.T",
        "W.W[at]W.T",
    ),
    "ip": (
        "B.B.B.B",
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "HHHH:HHHH:HHHH:HHH:HHHH:HH:HHHH:HHHH",
    ),
    "card": (
        "9999999999999999",
        "999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "+99 9 99 99 99 99",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
        "(99) 9999 9999",
    ),
    "ssn": ("999-99-9999",),
}
# Templates for hard negatives: dates, amounts, versions, citations and markup that resemble PII.
NON_PERSONAL_FORMATS = (
    "B",
    "9999",
    "99999",
    "9999999",
    "999999999",
    "B B",
    "9999 9999",
    "B, B, B",
    "9999-9999",
    "B-B",
    "(9999)",
    "(B)",
    "9999-99-99",
    "99/99/9999",
    "99.99.9999",
    "99-99-9999",
    "99:99",
    "99:99:99",
    "9999-99-99 99:99",
    "$B.99",
    "9,999,999",
    "9 999 999",
    "B.9%",
    "+B",
    "-9.999999",
    "9 + 9 = 99",
    "9.9",
    "9.9.",
    "v9.99.9",
    "B.B.B",
    "[B]",
    "[W]",
    "(W)",
    "W9",
    "W-B",
    "@W",
    "W @ W",
    "W.T",
    "www.W.T/W",
    "https://W.W.T/B",
    "W.W()",
    "W_W",
    "W: B",
    "HHHHHHHH",
    '"HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH"',
    "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
    "K",
    "KK",
    "W=K",
    "W_W=KK",
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "co.uk", "io")


def pattern_spans(text: str, check_sums: bool = True) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches that pass validation, sorted by start and then by rule."""
    spans = [
        Span(rule.kind, *match.span())
        for rule in RULES
        if any(character in text for character in rule.clue)
        for match in re.finditer(rule.pattern, text)
        if match[1]
        and rule.has_form(match[1])
        and (not check_sums or rule.has_checksum(match[1]))
    ]
    return sorted(spans, key=lambda span: span.start)


def generate_synthetic_value(
    template: str, words: list[str], rng: random.Random
) -> str:
    """Generate a random value from one of the templates above."""

    def random_word() -> str:
        if words and rng.random() < 0.6:
            return rng.choice(words)
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))

    def random_alphanumeric() -> str:
        letters = rng.choice(
            (string.ascii_uppercase, string.ascii_lowercase, string.ascii_letters)
        )
        return "".join(rng.choices(letters + string.digits, k=rng.randint(6, 14)))

    generators = {
        "9": lambda: rng.choice(string.digits),
        "B": lambda: str(rng.randrange(rng.choice((10, 100, 256, 256)))),
        "H": lambda: rng.choice("0123456789abcdef"),
        "K": random_alphanumeric,
        "W": random_word,
        "T": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
    }
    value = "".join(
        generators[symbol]() if symbol in generators else symbol for symbol in template
    )
    return value.upper() if rng.random() < 0.1 else value
