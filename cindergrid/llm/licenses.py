"""License detection using conditional compression.

The words around each license keyword form a block. Each block is compressed on its own and with each template
as a raw zstandard dictionary. If the block contains a template, that dictionary saves about as many bytes on the
block as on the template itself. Templates are ranked by this ratio, and candidates are aligned with the block
word by word. A candidate is confirmed if few words differ and none of them changes the legal meaning.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cindergrid.llm.batches import WorkerSingleton, sliced_udf
from cindergrid.llm.license_templates import TEMPLATES, LicenseTemplate
from cindergrid.llm.rows import text_or_empty

FINDINGS_SCHEMA = "array<struct<license: string, start: int, end: int, reduction: double, differences: array<string>>>"

# Every template must contain at least one of these keywords.
KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|reserved|redistribut|permission|domain"
    r"|(?:released|distributed|published|available)\s+under"
)

WORD_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+)*|[^\W\d_]+")

# Before matching, stop words are dropped and synonyms are mapped to a canonical form.
STOP_WORDS = frozenset({"a", "an", "the", "v", "version"})
SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "published": "licensed",
    "available": "licensed",
    "gplv": "gpl",
    "lgplv": "lgpl",
    "agplv": "agpl",
}

# Words that negate a notice, and all words whose insertion or deletion changes the license.
NEGATIONS = frozenset({"no", "not", "never", "neither", "nor"})
DISCRIMINATIVE_WORDS = NEGATIONS | {
    "lesser",
    "library",
    "affero",
    "nc",
    "nd",
    "sa",
    "noncommercial",
    "noderivatives",
    "sharealike",
}

# Insertions allowed even in a short template (e.g. "terms and conditions of"), capped at the template's word count.
MAX_INSERTED_WORDS = 4

# Words excluded from that allowance because they signal an exception or a stricter license.
RESTRICTIVE_WORDS = frozenset(
    "but except other than unlike without instead non commercial share alike derivatives derivs noderivs".split()
)

SENTENCE_END_PATTERN = re.compile(r"[.!?;]\s+[^\W\d_]|\n\s*\n")

# Candidate threshold: the bytes a template saves on a block, as a fraction of the bytes it saves on itself.
MIN_REDUCTION = 0.1

# Minimum number of words in a block on each side of a keyword.
MIN_SEARCH_RADIUS = 16


class TemplateMatch(NamedTuple):
    """A template match over words ``[first, end)``. ``evidence`` is the count of matching minus differing words.

    ``is_stretched`` is true if insertions push the match past the tolerance. Such a match must lie within one sentence.
    """

    evidence: int
    license: str
    first: int
    end: int
    reduction: float
    differences: list[str]
    is_stretched: bool


def _words(text: str) -> tuple[list[str], list[re.Match]]:
    """Tokenize the text and drop stop words. Return the normalized words and the regex matches that locate them."""
    tokens = [
        token
        for token in WORD_PATTERN.finditer(text)
        if token[0].lower() not in STOP_WORDS
    ]
    normalized = (token[0].lower().removesuffix(".0") for token in tokens)
    return [SYNONYMS.get(word, word) for word in normalized], tokens


def _words_to_bytes(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # Only the optimal parser used at the highest levels reliably finds every match in a tiny dictionary.
    return zstandard.ZstdCompressor(
        19, zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    )


class _CompiledTemplate:
    """A tokenized license template and its dictionary compressor."""

    def __init__(
        self, template: LicenseTemplate, baseline_compressor: zstandard.ZstdCompressor
    ):
        self.license = template.license
        self.words = _words(template.wording)[0]
        encoded = _words_to_bytes(self.words)
        self._aided = _build_compressor(encoded)
        self._own_saving = max(
            len(baseline_compressor.compress(encoded))
            - len(self._aided.compress(encoded)),
            1,
        )

    def reduction(self, block: bytes, baseline_size: int) -> float:
        return (baseline_size - len(self._aided.compress(block))) / self._own_saving

    def confirm(
        self, words: list[str], first: int, end: int, reduction: float, tolerance: float
    ) -> TemplateMatch | None:
        """Align the template at each occurrence of the longest common run, trying without extra insertions first."""
        template_words = self.words
        base_edits = int(tolerance * len(self.words))
        anchor = SequenceMatcher(
            None, template_words, words[first:end], autojunk=False
        ).find_longest_match()
        run = template_words[anchor.a : anchor.a + anchor.size]
        positions = range(first + anchor.b, end - len(run) + 1) if run else ()
        starts = [
            pos - anchor.a for pos in positions if words[pos : pos + len(run)] == run
        ]
        max_insertions = (
            min(MAX_INSERTED_WORDS, len(template_words)) if tolerance else 0
        )
        for max_edits in sorted({base_edits, max(base_edits, max_insertions)}):
            for start in starts:
                # Do not extend the window to the left if the anchor is at the start of the template.
                window = max(first, start - max_edits if anchor.a else start), min(
                    end, start + len(template_words) + max_edits
                )
                if match := self._align(
                    words, *window, reduction, base_edits, max_edits
                ):
                    return match
        return None

    def _align(
        self,
        words: list[str],
        first: int,
        end: int,
        reduction: float,
        base_edits: int,
        max_edits: int,
    ) -> TemplateMatch | None:
        """Match with up to ``base_edits`` word edits of any kind, or ``max_edits`` if the extra ones are insertions."""
        template_words = self.words
        opcodes = SequenceMatcher(
            None, template_words, words[first:end], autojunk=False
        ).get_opcodes()
        equal_spans = [
            (start, stop) for tag, _, _, start, stop in opcodes if tag == "equal"
        ]
        n_edits, deleted, inserted = 0, [], []
        for i, (tag, template_start, template_stop, start, stop) in enumerate(opcodes):
            if tag != "equal":
                replacement = (
                    words[first + start : first + stop]
                    if 0 < i < len(opcodes) - 1
                    else []
                )
                n_edits += max(template_stop - template_start, len(replacement))
                deleted += template_words[template_start:template_stop]
                inserted += replacement
        if (
            n_edits > max_edits
            or DISCRIMINATIVE_WORDS.intersection(deleted + inserted)
            or any(word[0].isdigit() for word in deleted)
        ):
            return None
        exceeds_tolerance = n_edits > base_edits
        if exceeds_tolerance and (
            len(deleted) > base_edits
            or any(word in RESTRICTIVE_WORDS or word[0].isdigit() for word in inserted)
        ):
            return None
        score = sum(stop - start for start, stop in equal_spans) - n_edits
        differences = [f"-{word}" for word in deleted] + [
            f"+{word}" for word in inserted
        ]
        first, end = first + equal_spans[0][0], first + equal_spans[-1][1]
        return TemplateMatch(
            score, self.license, first, end, reduction, differences, exceeds_tolerance
        )


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], tolerance: float):
        # Use a dummy dictionary so the baseline has the same settings and only the template text affects the size.
        self._unaided = _build_compressor(bytes(64))
        self._tolerance = tolerance
        # Bucket templates by length so they share blocks. In a much longer block, noise would mask the size reduction.
        self._wordings: dict[int, list[_CompiledTemplate]] = {}
        for compiled in (
            _CompiledTemplate(template, self._unaided) for template in templates
        ):
            radius = max(
                1 << int((1 + tolerance) * len(compiled.words)).bit_length(),
                MIN_SEARCH_RADIUS,
            )
            self._wordings.setdefault(radius, []).append(compiled)

    def scan(self, text: str) -> list[tuple]:
        words, tokens = _words(text)
        keyword_hits = [
            bisect_right(tokens, hit.start(), key=re.Match.end)
            for hit in re.finditer(KEYWORD_PATTERN, text)
        ]
        matches = []
        for radius, templates in self._wordings.items():
            for first in {hit - hit % radius for hit in keyword_hits}:
                matches += self._matches(
                    templates,
                    words,
                    max(first - radius, 0),
                    min(first + 2 * radius, len(words)),
                )
        matched_indices, findings = set(), []
        for match in sorted(matches, reverse=True):
            start = tokens[match.first].start()
            end = tokens[match.end - 1].end()
            if match.is_stretched and SENTENCE_END_PATTERN.search(text, start, end):
                continue
            if matched_indices.isdisjoint(range(match.first, match.end)):
                matched_indices.update(range(match.first, match.end))
                is_negated = match.first and words[match.first - 1] in NEGATIONS
                if not (
                    is_negated and text[tokens[match.first - 1].end() : start] == " "
                ):
                    findings.append(
                        (match.license, start, end, match.reduction, match.differences)
                    )
        return sorted(findings, key=lambda finding: finding[1])

    def _matches(
        self, templates: list[_CompiledTemplate], words: list[str], first: int, end: int
    ) -> Iterator[TemplateMatch]:
        """Yield the best confirmed match in a block, then recurse on the words before and after it."""
        block = _words_to_bytes(words[first:end])
        baseline_size = len(self._unaided.compress(block))
        ranked = sorted(
            (
                (template.reduction(block, baseline_size), template)
                for template in templates
            ),
            key=lambda r: -r[0],
        )
        confirmed = (
            template.confirm(words, first, end, reduction, self._tolerance)
            for reduction, template in ranked
            if reduction >= MIN_REDUCTION
        )
        if best := max(
            filter(None, confirmed), key=lambda match: match.evidence, default=None
        ):
            yield best
            yield from self._matches(templates, words, first, best.first)
            yield from self._matches(templates, words, best.end, end)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    tolerance: float = 0.15,
) -> DataFrame:
    """Add ``license_findings``, ordered by position and empty if no license is found. Requires no shuffle.

    Each finding has the ``license``, its ``start`` and ``end`` offsets in code points, the size ``reduction``,
    and the ``differences`` from the template: deleted (-) and inserted (+) words. ``tolerance`` is the maximum
    fraction of a template's words that may differ. If it is nonzero, even a short template allows up to four
    inserted words that do not change its meaning. Notices immediately preceded by a negation are ignored.
    """
    if not 0 <= tolerance < 1:
        raise ValueError("the tolerance is a share below 1")
    if not templates or not all(
        re.search(KEYWORD_PATTERN, template.wording) for template in templates
    ):
        raise ValueError(
            f"every template needs a cue word that matches {KEYWORD_PATTERN}"
        )
    template_rows = [tuple(template) for template in templates]
    scanner = WorkerSingleton(
        docs.sparkSession,
        template_rows,
        lambda rows: _LicenseScanner(
            [LicenseTemplate(*row) for row in rows], tolerance
        ),
    )
    arrow_type = to_arrow_type(DataType.fromDDL(FINDINGS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        keyword_mask = pc.match_substring_regex(texts, KEYWORD_PATTERN).to_pylist()
        return pa.array(
            [
                scanner.get().scan(text.as_py()) if has_keyword else []
                for text, has_keyword in zip(texts, keyword_mask)
            ],
            arrow_type,
        )

    return docs.withColumn(
        "license_findings", sliced_udf(scan_batch, FINDINGS_SCHEMA)(text_or_empty())
    )
