"""Licence detection in documents using a suffix automaton built from licence texts."""

from lotmend.llm.licenses.scan import find_licenses
from lotmend.llm.licenses.templates import KEY_PHRASES, Template, standard_templates

__all__ = ["KEY_PHRASES", "Template", "find_licenses", "standard_templates"]
