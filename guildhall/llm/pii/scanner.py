"""Single-pass PII scanner: an Aho-Corasick automaton finds anchors, and parsers run only there."""

from collections import defaultdict
from functools import cache
from operator import attrgetter
from typing import NamedTuple

import ahocorasick

from guildhall.llm.pii.parsers import PARSERS


class Span(NamedTuple):
    """A PII match: its type and its ``[start, end)`` offsets in code points."""

    kind: str
    start: int
    end: int


@cache
def _build_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and the indices of its parsers."""
    parsers_by_anchor = defaultdict(list)
    automaton = ahocorasick.Automaton()
    for parser_idx, parser in enumerate(PARSERS):
        for anchor in parser.anchors:
            parsers_by_anchor[anchor].append(parser_idx)
    for anchor, parser_indices in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parser_indices))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[Span]:
    """Return valid PII spans ordered by type, then start. Spans of the same type never overlap."""
    min_starts, matches = [0] * len(PARSERS), []
    for last_idx, (length, parser_indices) in _build_automaton().iter(text):
        start, end = last_idx + 1 - length, last_idx + 1
        for parser_idx in parser_indices:
            min_start = min_starts[parser_idx]
            if start >= min_start and (
                candidate := PARSERS[parser_idx].expand(text, start, end, min_start)
            ):
                min_starts[parser_idx] = candidate.end
                if candidate.is_valid:
                    matches.append((parser_idx, candidate.start, candidate.end))
    return [
        Span(PARSERS[parser_idx].kind, start, end)
        for parser_idx, start, end in sorted(matches)
    ]


def redact(text: str) -> str:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans."""
    parts, cursor = [], 0
    for kind, start, end in sorted(find_spans(text), key=attrgetter("start")):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
