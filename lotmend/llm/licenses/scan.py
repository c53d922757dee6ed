"""Scan documents for licences in a single pass, without a shuffle.

Each text is streamed through a suffix automaton of all templates, which gives the longest template
match ending at each word. Sufficiently long runs of matching words are chained when they appear in
the same order in the text and the template. A chain that covers enough of its template is reported
as a finding.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType

from lotmend.llm import corpus
from lotmend.llm.licenses.automaton import SuffixAutomaton
from lotmend.llm.licenses.templates import Template, standard_templates
from lotmend.llm.words import ASCII_NON_ALPHANUMERIC, WordBatch, slice_text_batches
from lotmend.schemas import BOOLEAN, LONG, TEXT, struct_of, array_of_structs

_FINDINGS_SCHEMA = array_of_structs(
    first_word=LONG,
    end_word=LONG,
    label=TEXT,
    coverage=DoubleType(),
    key_phrase=BOOLEAN,
)


@dataclass(frozen=True)
class ChainSettings:
    """Thresholds for matching a passage against a template.

    Attributes:
        min_run: Minimum number of words in a matching run. No template may be shorter.
        max_gap: Maximum number of words between chained runs, in both the text and the template.
        min_coverage: Minimum fraction of a template's words that a chain must cover.
        exact_words: Templates with at most this many words are treated as licence names and must
            match exactly.
    """

    min_run: int = 3
    max_gap: int = 20
    min_coverage: float = 0.7
    exact_words: int = 12


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    settings: ChainSettings = ChainSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``findings`` (in text order) for each row.

    A finding has a zero-based ``first_word``, an exclusive ``end_word``, the template's ``label``,
    the template ``coverage`` and a ``key_phrase`` flag. Text is tokenized on non-alphanumeric
    ASCII characters, with A-Z lower-cased. When matches overlap, the template with the highest
    score (covered words minus missing words) is chosen, with ties broken by template order. An
    empty or null text has no words and no findings.
    """
    matcher = _TemplateMatcher(
        standard_templates() if templates is None else templates, settings
    )
    texts = docs.select(corpus.doc_id(), corpus.text())
    schema = struct_of(doc_id=LONG, n_words=LONG, findings=_FINDINGS_SCHEMA)
    return corpus.map_texts(texts, partial(_scan, matcher), schema)


class _MatchRun(NamedTuple):
    """An exact match ending at word ``end`` in the text and ``template_end`` in the template."""

    end: int
    template_end: int
    length: int


class _MatchChain(NamedTuple):
    covered: int
    start: int
    end: int


class _TemplateMatcher:
    def __init__(self, templates: Sequence[Template], settings: ChainSettings):
        self.templates = list(templates)
        self.settings = settings
        template_texts = pa.array(
            [template.text for template in templates], pa.string()
        )
        words = WordBatch.split(template_texts, ASCII_NON_ALPHANUMERIC)
        self.vocabulary = words.vocabulary
        self.sizes = words.counts().tolist()
        if min(self.sizes, default=0) < settings.min_run:
            raise ValueError(
                f"a scan needs templates, each of {settings.min_run} words or more"
            )
        sequences = np.split(words.codes, words.bounds[1:-1])
        self.automaton = SuffixAutomaton([sequence.tolist() for sequence in sequences])

    def known_stretches(self, words: WordBatch) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (text index, offset, word ids) for in-vocabulary spans of ``min_run`` or more words.

        An out-of-vocabulary word resets the automaton to its initial state, so no match is lost.
        """
        word_ids = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        word_ids = word_ids[words.codes]
        in_vocab = word_ids >= 0
        continues_span = np.append(False, in_vocab) & np.append(in_vocab, False)
        continues_span[words.bounds] = False
        starts = np.flatnonzero(in_vocab & ~continues_span[:-1])
        ends = np.flatnonzero(in_vocab & ~continues_span[1:]) + 1
        is_long_enough = ends - starts >= self.settings.min_run
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        columns = (text_indices, starts - words.bounds[text_indices], starts, ends)
        for text_idx, offset, start, end in zip(
            *(column.tolist() for column in columns)
        ):
            yield text_idx, offset, word_ids[start:end].tolist()

    def long_runs(self, offset: int, span: list[int]) -> list[tuple[int, _MatchRun]]:
        """Return the maximal matching runs in a span, each with its template index."""
        automaton, runs = self.automaton, {}
        for end, (state, match_length) in enumerate(
            automaton.matching_statistics(span), offset + 1
        ):
            if match_length < self.settings.min_run:
                continue
            # Follow suffix links, since the longest match masks shorter ones in other templates.
            seen_templates = set()
            for suffix in automaton.suffixes(state):
                length = min(match_length, automaton.longest[suffix])
                if length < self.settings.min_run:
                    break
                for template_idx in automaton.ends[suffix].keys() - seen_templates:
                    seen_templates.add(template_idx)
                    for template_end in automaton.ends[suffix][template_idx]:
                        run_key = (template_idx, end - length, template_end - length)
                        runs[run_key] = _MatchRun(end, template_end, length)
        return [(run_key[0], run) for run_key, run in runs.items()]

    def findings(
        self, runs_by_template: dict[int, list[_MatchRun]], n_words: int
    ) -> list[tuple]:
        """Return all key phrase matches and the best non-overlapping chains of other templates."""
        ranked = sorted(
            (
                self.sizes[template_idx] - 2 * chain.covered,
                template_idx,
                chain.start,
                chain,
            )
            for template_idx, runs in runs_by_template.items()
            for chain in self._covering_chains(template_idx, sorted(runs))
        )
        matches, matched_mask = [], bytearray(n_words)
        for _, template_idx, _, (covered, start, end) in ranked:
            label, _, is_key_phrase = self.templates[template_idx]
            if not is_key_phrase:
                if any(matched_mask[start:end]):
                    continue
                matched_mask[start:end] = b"\x01" * (end - start)
            matches.append(
                (start, end, label, covered / self.sizes[template_idx], is_key_phrase)
            )
        return sorted(matches)

    def _covering_chains(
        self, template_idx: int, runs: list[_MatchRun]
    ) -> list[_MatchChain]:
        size = self.sizes[template_idx]
        max_gap = self.settings.max_gap
        chains = [
            _MatchChain(run.length, run.end - run.length, run.end) for run in runs
        ]
        if size <= self.settings.exact_words or self.templates[template_idx].key_phrase:
            return [chain for chain in chains if chain.covered == size]
        for index, run in enumerate(runs):
            for prev_index in range(
                bisect_left(runs, (run.end - run.length - max_gap,)), index
            ):
                prev_chain = chains[prev_index]
                advance = run.template_end - runs[prev_index].template_end
                gain = min(run.length, run.end - prev_chain.end, advance)
                if gain > 0 and advance - run.length <= max_gap:
                    extended = _MatchChain(
                        prev_chain.covered + gain, prev_chain.start, run.end
                    )
                    chains[index] = max(chains[index], extended)
        return [
            chain
            for chain in chains
            if chain.covered >= self.settings.min_coverage * size
        ]


def _scan(
    matcher: _TemplateMatcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = WordBatch.split(batch["text"], ASCII_NON_ALPHANUMERIC)
        runs = [defaultdict(list) for _ in range(batch.num_rows)]
        for text_idx, offset, span in matcher.known_stretches(words):
            for template_idx, run in matcher.long_runs(offset, span):
                runs[text_idx][template_idx].append(run)
        findings = list(map(matcher.findings, runs, words.counts()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts(),
                "findings": pa.array(findings, to_arrow_type(_FINDINGS_SCHEMA)),
            }
        )
