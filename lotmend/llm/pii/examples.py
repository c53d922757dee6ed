"""Synthetic training examples for the starter model, generated from templates.

All values are randomly generated rather than taken from real people. The examples also include
hard negatives (numbers and capitalised words that resemble PII) to reduce false positives.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable

from lotmend.llm.pii import lexicon
from lotmend.llm.pii.patterns import Span, luhn_sum
from lotmend.llm.pii.semi_crf import Example

# Templates by PII kind. "#" is a random digit, "{name}" is a placeholder filled by
# _ExampleGenerator, and "|" marks the start of the PII span.
_PII_TEMPLATES = {
    "email": (
        "|{local}@{host}.{domain}",
        "|{local}@{host}.{word}",
        "|{local} [at] {word} [dot] {domain}",
        "|{local}[at]{word}[dot]{domain}",
        "|{local} (at) {word} (dot) {domain}",
        "|{local}(at){word}.{domain}",
        "|{local} [at] {word}.{domain}",
        "|{user} at {word} dot {domain}",
        "|{user} dot {word} at {word} dot {domain}",
    ),
    "ip": (
        "|{byte}.{byte}.{byte}.{byte}",
        "|{byte}.{byte}.{byte}.{byte}",
        "|2###:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
    ),
    "card": ("|{card}",),
    "phone": (
        "|+# (###) ###-####",
        "|+# ###-###-####",
        "|+## ## #### ####",
        "|+## ### #######",
        "|+## # ## ## ## ##",
        "|+###########",
        "|(###) ###-####",
        "|###-###-####",
        "|###.###.####",
        "{phone_cue}{joint}|(###) ###-####",
        "{phone_cue}{joint}|###-###-####",
        "{phone_cue}{joint}|### ### ####",
        "{phone_cue}{joint}|#### #######",
        "{phone_cue}{joint}|## ## ## ## ##",
        "{phone_cue}{joint}|##########",
        "{phone_cue}{joint}|###-####",
    ),
    "name": (
        "|{given} {Word}",
        "|{given} {Word}",
        "|{given} {LETTER}. {Word}",
        "|{given} {given} {Word}",
        "{title} |{Word}",
        "{title}. |{Word}",
        "{title}. |{Word} {Word}",
        "{title}. |{given} {Word}",
        "{name_cue}{joint}|{Word} {Word}",
        "{name_cue}{joint}|{given} {Word}",
    ),
    "address": (
        "|{number} {Word} {street}",
        "|{number} {Word} {Word} {street}",
        "|{number} {Word} {street}, {Word}, {LETTER}{LETTER} #####",
        "|{number} {street_prefix} {Word}",
        "|{street_prefix} {Word} {number}",
    ),
    "birth_date": (
        "{birth_cue}{joint}|19##-0#-1#",
        "{birth_cue}{joint}|0#/1#/19##",
        "{birth_cue}{joint}|1#.0#.19##",
        "{birth_cue}{joint}|{day} {month} 19##",
        "{birth_cue}{joint}|{month} {day}, 19##",
    ),
    "ssn": (
        "|###-##-####",
        "{ssn_cue}{joint}|###-##-####",
        "{ssn_cue}{joint}|### ## ####",
    ),
    "iban": (
        "|{LETTER}{LETTER}## #### #### #### #### ##",
        "|{LETTER}{LETTER}## #### #### #### #### ####",
        "|{LETTER}{LETTER}####################",
    ),
}

# Templates for values that resemble PII but should not be labelled.
_HARD_NEGATIVE_TEMPLATES = (
    "{number}",
    "{number} {Word}",
    "{number} {word} {number}",
    "{digits}",
    "{digits} {digits}",
    "{bad_card}",
    "{bad_card}",
    "{bad_card}",
    "#.#",
    "#.##.#",
    "{byte}.{byte}.9##.{byte}",
    "#,###,###.##",
    "##:##:##",
    "19##-20##",
    "###-####",
    "20##-0#-1#",
    "0#/1#/20##",
    "1#.0#.20##",
    "{day} {month} 20##",
    "{month} {day}, 20##",
    "978-#-####-####-#",
    "{number_cue}{joint}{digits}",
    "{number_cue}{joint}#.#",
    "{number_cue}{joint}###-###-####",
    '{word} = "{hex}{hex}{hex}{hex}{hex}{hex}{hex}{hex}"',
    '{WORD} = "{HEX}"',
    "{LETTER}{LETTER}-{LETTER}{LETTER} #.#",
    "@{word}",
    "{word} at {word}",
    "{word} dot {word}",
    "{Word} {Word}",
    "{Word} {Word} {Word}, {number_cue} #",
    "{given} {word}",
    "{name_cue} {word} {word}",
    "{number} {word} {lower_street}",
)


def generate_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate ``count`` lines with annotated spans. Output is deterministic for a given seed."""
    generator = _ExampleGenerator(seed)
    return [generator.line() for _ in range(count)]


class _ExampleGenerator:
    def __init__(self, seed: int):
        self.random = rng = random.Random(seed)
        self.parts = {
            "word": self.word,
            "Word": lambda: self.word(2).title(),
            "WORD": lambda: self.word(2).upper(),
            "LETTER": lambda: rng.choice(string.ascii_uppercase),
            "number": lambda: str(rng.randrange(1, 10 ** rng.randint(1, 4))),
            "digits": lambda: self.fill("#" * rng.randint(1, 12)),
            "day": lambda: str(rng.randint(1, 28)),
            "byte": lambda: str(rng.randrange(rng.choice((10, 256, 256)))),
            "hex": lambda: f"{rng.getrandbits(16):x}",
            "HEX": lambda: f"{rng.getrandbits(160):X}",
            "card": lambda: self.card(valid=True),
            "bad_card": lambda: self.card(valid=False),
            "user": lambda: rng.choice((self.word(), rng.choice(lexicon.GIVEN_NAMES))),
            "local": self.one_of(
                ["{user}", "{user}.{word}", "{word}##", "{word}.##", "{given}"]
            ),
            "host": self.one_of(
                ["{word}", "{word}", "{word}.{word}", "{word}#.{word}"]
            ),
            "joint": self.one_of([" ", ": ", ": ", " {word} "]),
            "domain": self.one_of(lexicon.TOP_LEVEL_DOMAINS),
            "lower_street": self.one_of(lexicon.STREET_SUFFIXES),
        }
        for name in ("title", "given", "street", "month"):
            self.parts[name] = self.one_of(
                [word.title() for word in lexicon.WORD_CLASSES[name]]
            )
        for name, words in {
            **lexicon.CONTEXT_CUES,
            "street_prefix": lexicon.STREET_PREFIXES,
        }.items():
            case_fns = (str.lower, str.lower, str.title, str.upper)
            self.parts[name] = self.one_of(
                [case_fn(word) for word in words for case_fn in case_fns]
            )

    def one_of(self, templates: list[str]) -> Callable[[], str]:
        return lambda: self.fill(self.random.choice(templates))

    def fill(self, template: str) -> str:
        def replace_placeholder(match: re.Match) -> str:
            return (
                self.parts[match[1]]()
                if match[1]
                else self.random.choice(string.digits)
            )

        return re.sub(r"#|\{(\w+)\}", replace_placeholder, template)

    def word(self, min_length: int = 1) -> str:
        letters = self.random.choices(
            string.ascii_lowercase, k=self.random.randint(min_length, 9)
        )
        return "".join(letters)

    def card(self, valid: bool) -> str:
        payload = self.fill("#" * self.random.choice((12, 14, 15, 15, 15, 18)))
        checksum_error = 0 if valid else self.random.randint(1, 9)
        digits = payload + str((checksum_error - luhn_sum(payload + "0")) % 10)
        return self.random.choice(("", "", " ", "-")).join(re.findall(".{1,4}", digits))

    def filler(self, min_words: int) -> str:
        templates = self.random.choices(("{word}", "{Word}", "{WORD}"), (12, 2, 1), k=3)
        punctuation = self.random.choices(
            ("", ",", ".", "!!", " |", ":"), (24, 3, 4, 1, 1, 1), k=3
        )
        words = [
            self.fill(template) + mark + " "
            for template, mark in zip(templates, punctuation)
        ]
        return "".join(words[: self.random.randint(min_words, 3)])

    def line(self) -> Example:
        text, spans = self.filler(0), []
        for _ in range(self.random.randint(1, 2)):
            if self.random.random() < 0.55:
                kind = self.random.choice(
                    [*_PII_TEMPLATES, "email", "phone", "phone", "name"]
                )
                prefix, value = map(
                    self.fill, self.random.choice(_PII_TEMPLATES[kind]).split("|")
                )
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
                text += prefix + value
            else:
                text += self.fill(self.random.choice(_HARD_NEGATIVE_TEMPLATES))
            end = len(text)
            # Add a separator, since a capitalised word right after a name would look like part of it.
            text += self.fill(
                self.random.choice((" {word} ", " {word} ", ". ", ", ", "! "))
            )
            text += self.filler(1)
        return text[: self.random.choice((end, None, None))].rstrip(), spans
