"""Generate synthetic PII and hard negatives for training a tagger without labelled data.

In the templates, ``#`` is a digit, ``%`` is a non-zero digit, ``?`` is an uppercase letter, and a
name in braces is a placeholder defined in :func:`_fill_template`.
"""

import calendar
import re
import string
from random import Random

from eventmart.llm.pii_segments import NAME_CUES, luhn_sum

DATE_TEMPLATES = (
    "{day}/{month}/{year}",
    "{day}.{month}.{year}",
    "{year}-0%-1#",
    "{day} {Month} {year}",
    "{Month} {day}, {year}",
)

ENTITY_TEMPLATES = {
    "email": (
        "{word}@{word}.{tld}",
        "{word}.{word}@{word}.{word}.{tld}",
        "{word}.##@{word}#.{word}.{tld}",
        "{word}_{word}#@{word}-{word}.{tld}",
        "{Word}.{Word}@{word}.{tld}",
        "{word} [at] {word} [dot] {tld}",
        "{word}.{word} [at] {word} [dot] {tld}",
        "{word}(at){word}.{tld}",
        "{word}[at]{word}.{tld}",
        "{word} (at) {word} (dot) {tld}",
    ),
    "ip": (
        "{byte}.{byte}.{byte}.{byte}",
        "{byte}.{byte}.{byte}.{byte}",
        "{byte}[.]{byte}[.]{byte}[.]{byte}",
    ),
    "card": (
        "%###############",
        "%### #### #### ####",
        "%###-####-####-####",
        "%###.####.####.####",
        "3##############",
        "3### ###### #####",
    ),
    "phone": (
        "+% (###) ###-####",
        "+%# ## #### ####",
        "+%##########",
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0## #### ####",
        "0% ## ## ## ##",
    ),
    "national_id": ("###-##-####", "?? ## ## ## ?"),
    "iban": (
        "??## #### #### #### #### ##",
        "??####################",
        "??## ???? #### #### #### ##",
        "??##????##############",
    ),
    "birth_date": DATE_TEMPLATES,
    "address": (
        "{byte} {Word} {Street}",
        "%### {Word} {Street}",
        "{byte} {Word} {Word} {Street}",
        "{byte} rue {Word}",
        "Calle {Word} {byte}",
        "{Word} Straße {byte}",
    ),
    "person": (
        "{Word}",
        *["{Word} {Word}"] * 2,
        "{Word} ?. {Word}",
        "{Word} {Word}-{Word}",
    ),
}

# Context words that precede a value. An empty string means the kind can also appear without a cue.
CONTEXT_CUES = {
    "email": ("", "", "email:", "write to", "contact"),
    "ip": ("", "", "IP", "from host", "address"),
    "card": ("", "", "card", "card number:", "paid with"),
    "phone": ("", "", "call", "phone:", "Tel.", "mobile"),
    "national_id": ("", "SSN", "social security number", "insurance number:"),
    "iban": ("", "IBAN", "account"),
    "birth_date": (
        "born",
        "born on",
        "date of birth:",
        "DOB",
        "geboren am",
        "né le",
        "nacido el",
    ),
    "address": ("", "lives at", "address:", "ship to"),
    "person": (*NAME_CUES, *(f"{cue}." for cue in NAME_CUES if len(cue) < 4), "Prof."),
}

HARD_NEGATIVE_TEMPLATES = (
    *DATE_TEMPLATES,
    *(
        f"{cue} {date}"
        for cue in ("on", "published on", "am", "date:")
        for date in DATE_TEMPLATES
    ),
    *("%" + "#" * length for length in (0, 1, 2, 3, 4, 5, 7, 9, 11)),
    "version %.",
    "Version %.#.",
    "?? ??-?? %.#.",
    "v%.#.##",
    "%.#.#.#.#",
    "%.#.%###.#",
    "{byte}.3##.{byte}.9##",
    "$%,###.##",
    "%#.# kg",
    "% ### ###",
    "1#:3#",
    "{year}-{year}",
    "in {year} {Word} {Word}",
    "{byte} {Word} {Word}",
    "{Word} {Word} {byte}",
    "pages {byte}-{byte}",
    "{byte} {byte} {byte} {byte} {byte}",
    "ISBN 978-#-###-#####-#",
    "order ??-######",
    'token = "{hex}"',
    "{hex}",
    "@{word}",
    "{byte} @ %.##",
    "{word}.{tld}/{word}/{byte}",
    "Dear Customer",
    "Dear Sir",
)

STREET_SUFFIXES = (
    "Street",
    "Avenue",
    "Road",
    "Lane",
    "Drive",
    "Boulevard",
    "St",
    "Ave",
    "Rd",
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es", "edu")


def generate_entity(kind: str, rng: Random) -> tuple[str, str]:
    """Return a random (context cue, value) pair for the given PII kind."""
    value = _fill_template(rng.choice(ENTITY_TEMPLATES[kind]), rng)
    return rng.choice(CONTEXT_CUES[kind]), (
        _with_check_digit(value, 0) if kind == "card" else value
    )


def generate_hard_negative(rng: Random) -> str:
    """Return a non-PII string that resembles PII, typically containing digits or an at sign."""
    if rng.random() < 0.1:
        return _with_check_digit(
            _fill_template(rng.choice(ENTITY_TEMPLATES["card"]), rng), rng.randint(1, 9)
        )
    return _fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES), rng)


def generate_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))


def _with_check_digit(number: str, checksum_offset: int) -> str:
    digits = re.sub(r"\D", "", number[:-1])
    return number[:-1] + str((checksum_offset - luhn_sum(f"{digits}0")) % 10)


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.randint(0, 9),
        "%": lambda: rng.randint(1, 9),
        "?": lambda: rng.choice(string.ascii_uppercase),
        "{word}": lambda: generate_word(rng),
        "{Word}": lambda: generate_word(rng).title(),
        "{tld}": lambda: rng.choice(TOP_LEVEL_DOMAINS),
        "{Street}": lambda: rng.choice(STREET_SUFFIXES),
        "{byte}": lambda: rng.randint(0, rng.choice((9, 99, 255))),
        "{day}": lambda: rng.randint(1, 28),
        "{month}": lambda: f"{rng.randint(1, 12):0{rng.randint(1, 2)}}",
        "{Month}": lambda: calendar.month_name[rng.randint(1, 12)],
        "{year}": lambda: rng.randint(1930, 2025),
        "{hex}": lambda: rng.randbytes(rng.choice((4, 20))).hex(),
    }
    return re.sub(r"[#%?]|\{\w+\}", lambda match: str(generators[match[0]]()), template)
