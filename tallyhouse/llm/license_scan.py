"""Detect licenses using templates compiled into word-level automata.

A passage matches only if it contains every required word in order, with nothing in between except
what the markup allows. A license with an inserted "not" is therefore rejected, while one with a
different copyright holder still matches. The scan runs within each partition, without a shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.license_templates import DEFAULT_TEMPLATES, Template
from tallyhouse.llm.words import (
    Words,
    alphanumeric,
    chunks,
    lookup_indices,
    build_list_array,
)

_TEMPLATE_MARKUP_PATTERN = re.compile(r"(\[\[|\]\]|\{\{.*?\}\})")
_PLACEHOLDER_PATTERN = re.compile(r"\{\{\w+ (\d+)-(\d+)\}\}")

_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint,
    matches array<struct<label string, form string, start bigint, end bigint>>, coverage double
"""


class TokenAutomaton:
    """A linear NFA in which each state consumes one word, with epsilon edges over optional states.

    ``vocabulary`` maps words to token IDs across all templates and is updated in place with this
    template's words.
    """

    def __init__(self, markup: str, vocabulary: dict[bytes, int]) -> None:
        self._reads: list[int | None] = []
        self._skips: dict[int, list[int]] = defaultdict(list)
        optional_starts = []
        for part in _TEMPLATE_MARKUP_PATTERN.split(markup):
            current_state = len(self._reads)
            if part == "[[":
                optional_starts.append(current_state)
            elif (
                part == "]]" and optional_starts and optional_starts[-1] < current_state
            ):
                self._skips[optional_starts.pop()].append(current_state)
            elif placeholder := _PLACEHOLDER_PATTERN.fullmatch(part):
                min_words, max_words = map(int, placeholder.groups())
                self._reads += [None] * max_words
                for state in range(
                    current_state + min_words, current_state + max_words
                ):
                    self._skips[state].append(current_state + max_words)
            elif _TEMPLATE_MARKUP_PATTERN.fullmatch(part):
                raise ValueError(f"misplaced or malformed markup: {part}")
            else:
                for word in Words(pa.array([part]), alphanumeric).array().to_pylist():
                    self._reads.append(vocabulary.setdefault(word, len(vocabulary)))
        if optional_starts:
            raise ValueError("an optional region is not closed")
        self._openings = self._first_words(0)

    def _first_words(self, state: int) -> list[int]:
        if state == len(self._reads) or self._reads[state] is None:
            raise ValueError(
                "every way through a template must begin with wording of its own"
            )
        alternatives = [
            word for target in self._skips[state] for word in self._first_words(target)
        ]
        return [self._reads[state], *alternatives]

    def find(
        self, token_ids: np.ndarray, known_positions: np.ndarray, words: Words
    ) -> list[tuple[int, int]]:
        """Return the non-overlapping leftmost-longest matches as ranges of word positions.

        ``known_positions`` holds the positions of in-vocabulary tokens. All candidate matches
        advance together, one state at a time. Each is an array column holding its start position,
        next word position and document end position.
        """
        starts = known_positions[np.isin(token_ids[known_positions], self._openings)]
        doc_ends = words.bounds[words.text_of(starts) + 1]
        pending = defaultdict(list, {0: [np.stack([starts, starts, doc_ends])]})
        while (state := min(pending)) < len(self._reads):
            incoming = pending.pop(state)
            candidates = (
                np.unique(np.hstack(incoming), axis=1)
                if len(incoming) > 1
                else incoming[0]
            )
            for target in self._skips.get(state, ()):
                pending[target].append(candidates)
            candidates = candidates[:, candidates[1] < candidates[2]]
            if self._reads[state] is not None:
                candidates = candidates[
                    :, token_ids[candidates[1]] == self._reads[state]
                ]
            if candidates.size:
                pending[state + 1].append(candidates + [[0], [1], [0]])
            if not pending:
                return []

        starts, ends, _ = np.hstack(pending[state])
        matches = []
        for index in np.lexsort((-ends, starts)):
            if not matches or starts[index] >= matches[-1][1]:
                matches.append((starts[index], ends[index]))
        return matches


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = DEFAULT_TEMPLATES
) -> DataFrame:
    """Scan for licenses and return each row's ``doc_id``, ``n_words``, ``matches`` and ``coverage``.

    Each match has its template's ``label`` and ``form``, plus zero-based ``start`` and exclusive
    ``end`` word offsets. Matches are sorted by start and end; matches from different templates may
    overlap. ``coverage`` is the fraction of words in any match. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased.

    Null or blank text yields no words, no matches and a coverage of 0. Every input row produces one
    output row, including rows with null or duplicate IDs. Empty input produces empty output.
    """
    vocabulary: dict[bytes, int] = {}
    automata = [TokenAutomaton(template.markup, vocabulary) for template in templates]
    labels = pa.array([template.label for template in templates], pa.string())
    forms = pa.array([template.form for template in templates], pa.string())

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary_array = pa.array(list(vocabulary), pa.large_binary())
        for chunk in chunks(batches, 2**21):
            words = Words(chunk["text"], alphanumeric)
            token_ids = lookup_indices(words.array(), vocabulary_array)
            known_positions = np.flatnonzero(token_ids >= 0)
            spans = sorted(
                (start, end, template_index)
                for template_index, automaton in enumerate(automata)
                for start, end in automaton.find(token_ids, known_positions, words)
            )
            starts, ends, template_indices = np.array(spans, np.int64).reshape(-1, 3).T
            doc_indices = words.text_of(starts)
            max_ends = np.maximum.accumulate(np.append(0, ends))
            covered_counts = np.bincount(
                doc_indices,
                max_ends[1:] - np.maximum(starts, max_ends[:-1]),
                len(chunk),
            )
            doc_starts = words.bounds[doc_indices]
            matches = pa.StructArray.from_arrays(
                [
                    labels.take(template_indices),
                    forms.take(template_indices),
                    starts - doc_starts,
                    ends - doc_starts,
                ],
                ["label", "form", "start", "end"],
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": words.counts,
                    "matches": build_list_array(matches, doc_indices, len(chunk)),
                    "coverage": covered_counts / np.maximum(words.counts, 1),
                }
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        scan_batches, _RESULT_SCHEMA
    )
