"""Synthetic labelled examples for training the PII model without real personal data.

Random values in common PII formats are inserted between corpus words. Non-PII values are inserted
the same way as negative examples, so that the model learns not to flag them.
"""

import random
import string
from collections.abc import Iterator, Sequence

from leadrank.llm.pii_patterns import Span

Example = tuple[str, list[Span]]

# Maps each entity kind to its (prefixes, value templates). Alternatives are separated by "|".
FORMATS = {
    "email": (
        "||mail |Email: ",
        "{word}@{word}.com|{word}.{word}@{word}.org|{Word}_{word}{d2}@{word}.{word}.net"
        "|{word}.{d2}@{word}{d1}.{word}.com|{word} at {word} dot com|{word}[at]{word}[dot]org"
        "|{word} @ {word}.com",
    ),
    "ip": (
        "||IP |host ",
        "{byte}.{byte}.{byte}.{byte}|{byte}.{byte}.{byte}.{byte}"
        "|{x4}:{x4}:{x4}:{x4}:{x4}:{x4}:{x4}:{x4}|fe80::{x4}:{x4}:{x4}:{x4}",
    ),
    "card": (
        "||card |Card: ",
        "4{d15}|5{d15}|6{d15}|3{d14}|4{d3} {d4} {d4} {d4}|5{d3} {d4} {d4} {d4}"
        "|4{d3}-{d4}-{d4}-{d4}|5{d3}-{d4}-{d4}-{d4}|3{d3} {d6} {d5}",
    ),
    "phone": (
        "||call |Phone: |Tel. ",
        "+{d1} ({d3}) {d3}-{d4}|({d3}) {d3}-{d4}|{d3}-{d3}-{d4}|{d3}.{d3}.{d4}"
        "|+{d2} {d2} {d4} {d4}|+{d2} {d3} {d7}|+{d11}|+{d1}-{d3}-{d3}-{d4}",
    ),
    "ssn": ("|SSN |SSN: ", "{d3}-{d2}-{d4}"),
    "secret": (
        'password=|password: |Password is |pwd=|token = "|TOKEN = "|token=|secret: |api_key="|key=',
        "{x12}|{x20}|{x32}|{x40}|{X40}|{a10}|{a16}|{a24}|{a40}|{word}{d3}",
    ),
    "key": ("", "AKIA{A16}|ASIA{A16}|ghp_{a36}|sk_live_{a24}"),
    "person": (
        "Mr. |Mrs. |Ms. |Dr. |Prof. |Mr |my name is |Name: ",
        "{Word} {Word}|{Word} {Word}|{Word}|{Word} {Word}-{Word}",
    ),
    "address": (
        "|at |Address: ",
        "{n} {Word} Street|{n} {Word} Avenue|{n} {Word} {Word} Road|{n} {Word} Road"
        "|{n} {Word} Lane",
    ),
}
NON_PII_FORMATS = (
    "{n}|{n}.|{n} {n} {n}|{n}, {n}|{d4}|{d6}|{d8}|{d10}|1{d12}|1{d15}|{d1}.{d1}|{d1}.{d1}.|{n}.{d2}"
    "|{n}%|${n}.{d2}|{n},{d3},{d3}|+{n}|({n})|[{n}]"
    "|{d4}-{d4}|{d3}-{d3}|{d4}-{d2}-{d2}|{d2}/{d2}/{d4}"
    "|{d2}.{d2}.{d4}|{d2}:{d2}|{d2}:{d2}:{d2}|{d4}-{d2}-{d2} {d2}:{d2}:{d2}|version {d1}."
    "|v{d1}.{n}.{n}|{d1}.{n}.{n}|{WORD}-{WORD} {d1}.{d1}.|ISBN 978-{d1}-{d3}-{d5}-{d1}|order {d7}"
    "|1{d3} 1{d3} 2{d3} 2{d3}|{n} {Word} {Word}|{n} {Word}|{word}{d1}|{WORD}{d2}|{d1}.{d15}"
    "|commit {x40}|{x8}|{x32}|@{word}|{word} @ {n}|name {word}|name is {word}|key {word}"
    "|key is {word}|token {word}|secret {word}|password {word}|password is {word}|dot {word}"
    "|name. {Word}|key. {Word}|{Word} Street"
)
ALPHABETS = {
    "d": string.digits,
    "x": string.digits + "abcdef",
    "X": string.digits + "ABCDEF",
    "a": string.digits + string.ascii_letters,
    "A": string.digits + string.ascii_uppercase,
}
ENDINGS = ("", "", "", "", ".", ",", ";", ")", "!!", "***")
NON_PII_SHARE = 0.4


def generate_synthetic_examples(
    words: Sequence[str], seed: int = 0
) -> Iterator[Example]:
    """Yield an infinite stream of examples, using consecutive PII-free ``words`` as context."""
    rng = random.Random(seed)
    values = RandomValues(rng)
    words = words or [values["word"] for _ in range(100)]

    def sample_context() -> str:
        start = rng.randrange(len(words))
        return "".join(f"{word} " for word in words[start : start + rng.randint(0, 3)])

    def render_random_template(templates: str) -> str:
        return rng.choice(templates.split("|")).format_map(values)

    while True:
        line, spans = sample_context(), []
        for _ in range(rng.choice([1, 1, 1, 2])):
            if rng.random() < NON_PII_SHARE:
                line += render_random_template(NON_PII_FORMATS)
            else:
                kind = rng.choice(list(FORMATS))
                prefix, value = map(render_random_template, FORMATS[kind])
                spans.append(Span(kind, len(line + prefix), len(line + prefix + value)))
                line += prefix + value + '"' * prefix.endswith('"')
            line += f"{rng.choice(ENDINGS)} {sample_context()}"
        yield line, spans


class RandomValues:
    """Random template field values: a word, a small number, a byte, or ``d4`` for four digits."""

    def __init__(self, rng: random.Random) -> None:
        self._rng = rng

    def __getitem__(self, field: str) -> str:
        if field.lower() == "word":
            word = "".join(
                self._rng.choices(string.ascii_lowercase, k=self._rng.randint(2, 12))
            )
            return {"word": word, "Word": word.title(), "WORD": word.upper()}[field]
        if field in ("n", "byte"):
            limit = 256 if field == "byte" else 10 ** self._rng.randint(1, 4)
            return str(self._rng.randrange(limit))
        return "".join(self._rng.choices(ALPHABETS[field[0]], k=int(field[1:])))
