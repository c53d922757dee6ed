"""Licence texts, notices and names used as match templates."""

from __future__ import annotations

import re
from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    """A reference text that identifies a licence.

    Attributes:
        key_phrase: If true, report every exact occurrence, even inside a longer match. Other
            templates may match approximately, and only the best of overlapping matches is kept.
    """

    label: str
    text: str
    key_phrase: bool = False


KEY_PHRASES = (
    Template("mit", "under the MIT License", key_phrase=True),
    Template("apache-2", "Apache License, Version 2", key_phrase=True),
    Template("cc-by-nc", "CC BY-NC", key_phrase=True),
)


def standard_templates() -> list[Template]:
    """Return the key phrases plus the common licence templates from ``templates.txt``."""
    content = files(__package__).joinpath("templates.txt").read_text(encoding="utf-8")
    _, *sections = re.split(r"^\[(.+)\]\n", content, flags=re.MULTILINE)
    templates = (
        Template(label, text)
        for label, section in zip(sections[::2], sections[1::2])
        for text in re.split(r"^- ", section, flags=re.MULTILINE)[1:]
    )
    return [*KEY_PHRASES, *templates]
