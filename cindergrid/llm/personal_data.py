"""Information-theoretic PII redaction, based on Sánchez and Batet's C-sanitisation (2016).

Masking an address is not enough if it can be inferred from the surrounding words. For a protected entity c
and a term t, corpus statistics estimate the fraction of the entity's information that the term discloses:

    disclosure(c, t) = PMI(c, t) / IC(c) = log(p(c | t) / p(c)) / -log p(c)

All counts are document frequencies, and every entity is scored, however rare. p(c) is the fraction of
documents that mention c. p(c | t) is that fraction among documents containing t, smoothed towards p(c) to
reduce the effect of chance co-occurrences:

    p(c | t) = (n(c, t) + smoothing * p(c)) / (n(t) + smoothing)

In a document that mentions c, a term at or above the threshold is generalised. If its generalisation also
reaches the threshold, the term is redacted. Documents that mention no protected entity are unchanged.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    first,
    inline,
    lit,
    log,
    map_from_entries,
    size,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cindergrid.llm.batches import per_text_udf
from cindergrid.llm.identifiers import (
    Span,
    extract_digits,
    find_identifiers,
    replace_spans,
)
from cindergrid.llm.rows import (
    with_lookup_column,
    unused_column_name,
    stored_lookup,
    text_or_empty,
)
from cindergrid.sources.scratch import materialize

TERM_PATTERN = re.compile(r"[^\W\d_]+")
REDACTION_PLACEHOLDER = "[REDACTED]"
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, replacement: string>>"


def stem(term: Column) -> Column:
    """Generalise a term to its first three letters followed by ``*``. Requires no taxonomy."""
    return concat(substring(term, 1, 3), lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for which entities to protect and how strictly to redact related terms.

    ``names`` lists case-insensitive phrases to protect in addition to the detected identifiers. ``smoothing``
    is a pseudocount of randomly drawn documents added for each term, so it affects rare terms most.
    ``generalise`` maps a term to a broader one, for example through a taxonomy, or to null if there is none.
    """

    threshold: float = 0.9
    smoothing: float = 0.5
    names: Sequence[str] = ()
    generalise: Callable[[Column], Column] = stem


class _EntityTermExtractor:
    """Extracts and redacts the entities and terms in a single text."""

    def __init__(self, policy: RedactionPolicy):
        names_pattern = "|".join(
            map(re.escape, sorted(filter(None, policy.names), key=len, reverse=True))
        )
        self._names = (
            re.compile(rf"(?<!\w)(?:{names_pattern})(?!\w)", re.IGNORECASE)
            if names_pattern
            else None
        )

    def _mentions(self, text: str) -> list[Span]:
        name_matches = self._names.finditer(text) if self._names else ()
        return find_identifiers(text) + [
            Span("name", *match.span(), "[NAME]") for match in name_matches
        ]

    @staticmethod
    def _entity(text: str, span: Span) -> str:
        mention = text[span.start : span.end]
        return f"{span.kind}:{extract_digits(mention) if span.kind in ('card', 'phone') else mention.lower()}"

    @staticmethod
    def _words_outside(text: str, mentions: list[Span]) -> list[re.Match]:
        words, offset = [], 0
        for span in sorted(mentions, key=lambda span: span.start):
            words += TERM_PATTERN.finditer(text, offset, span.start)
            offset = max(offset, span.end)
        return [*words, *TERM_PATTERN.finditer(text, offset)]

    @staticmethod
    def terms(text: str) -> list[str]:
        return list(set(map(str.lower, TERM_PATTERN.findall(text))))

    def exposure(self, text: str) -> list[tuple[list[str], list[str]]]:
        """Return ``[(entities, terms)]``, or an empty list if the text mentions no entity."""
        entities = {self._entity(text, span) for span in self._mentions(text)}
        return [(sorted(entities), self.terms(text))] if entities else []

    def sanitise(
        self, text: str, edits: list[tuple[str, str]] | None
    ) -> tuple[list[Span], str | None]:
        """Return all spans and the redacted text, which is None if there are no spans."""
        spans = self._mentions(text)
        replacements = dict(edits or ())
        for match in self._words_outside(text, spans) if replacements else ():
            if match[0].lower() in replacements:
                spans.append(
                    Span("term", *match.span(), replacements[match[0].lower()])
                )
        return spans, replace_spans(text, spans) if spans else None


def _with_generalisations(terms: Column, policy: RedactionPolicy) -> Column:
    return array_union(terms, transform(terms, policy.generalise))


def _extract_entity_mentions(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return ``key``, ``n_copies``, ``entities`` and ``terms`` for each distinct text that mentions an entity."""
    extract_udf = per_text_udf(
        _EntityTermExtractor(policy).exposure,
        "array<struct<entities: array<string>, terms: array<string>>>",
    )
    pii_texts = docs.select(
        xxhash64("text").alias("key"), inline(extract_udf(text_or_empty()))
    )
    array_aggs = (first(name).alias(name) for name in ("entities", "terms"))
    return materialize(
        pii_texts.groupBy("key").agg(count("*").alias("n_copies"), *array_aggs),
        "exposed-texts",
    )


def _aggregate_entities(pii_texts: DataFrame) -> DataFrame:
    """Return each ``entity`` with its document count (``n_entity``) and a 64-bit hash of its text set (``texts``)."""
    mentions = pii_texts.select("key", "n_copies", explode("entities").alias("entity"))
    return mentions.groupBy("entity").agg(
        F.sum("n_copies").alias("n_entity"), bit_xor("key").alias("texts")
    )


def _compute_disclosures(
    docs: DataFrame, pii_texts: DataFrame, entities: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    exploded_term = explode(_with_generalisations(col("terms"), policy)).alias("term")
    terms = docs.select(
        per_text_udf(_EntityTermExtractor.terms, "array<string>")(
            text_or_empty()
        ).alias("terms")
    ).select(exploded_term)
    candidate_terms = stored_lookup(
        pii_texts.select(exploded_term).distinct(), "paired-terms", "term"
    )
    if candidate_terms.is_broadcast:
        # Prefilter only with a broadcast join. Otherwise count all terms, so that partial aggregation
        # combines the frequent ones before the shuffle.
        terms = candidate_terms.join(terms, "left_semi")
    term_counts = stored_lookup(
        terms.groupBy("term").agg(count("*").alias("n_term")), "counted-terms", "term"
    )

    mentions = pii_texts.select("key", explode("entities").alias("entity"))
    mentions = stored_lookup(
        entities.select("entity", "n_entity"), "entities", "entity"
    ).join(mentions, "inner")
    cooccurrences = mentions.join(pii_texts.drop("entities"), "key").select(
        "entity", "n_entity", "n_copies", exploded_term
    )
    pair_counts = cooccurrences.groupBy("entity", "n_entity", "term").agg(
        F.sum("n_copies").alias("n_both")
    )

    p_entity = col("n_entity") / docs.count()
    p_entity_given_term = (col("n_both") + policy.smoothing * p_entity) / (
        col("n_term") + policy.smoothing
    )
    disclosure = coalesce(
        try_divide(log(p_entity_given_term / p_entity), -log(p_entity)), lit(0.0)
    )
    return term_counts.join(pair_counts, "inner", cooccurrences).select(
        "entity", "term", disclosure.alias("disclosure")
    )


def compute_term_disclosures(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Compute the ``disclosure`` score for each ``entity`` and each co-occurring ``term`` or generalisation.

    An entity mentioned in every document has no information content, so its scores are 0.
    """
    pii_texts = _extract_entity_mentions(docs, policy)
    return _compute_disclosures(docs, pii_texts, _aggregate_entities(pii_texts), policy)


def _build_term_replacements(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the ``key`` and term-to-replacement map (``value``) of each text whose terms disclose its entities."""
    pii_texts = _extract_entity_mentions(docs, policy)
    # Entities that occur in exactly the same texts (e.g. an address list) have equal scores, so score one per group.
    entities = (
        _aggregate_entities(pii_texts)
        .groupBy("texts", "n_entity")
        .agg(F.min("entity").alias("entity"))
    )
    disclosing_terms = _compute_disclosures(docs, pii_texts, entities, policy).filter(
        col("disclosure") >= policy.threshold
    )

    # Look up both the term and its generalisation, which may disclose another entity in the same text.
    term_forms = pii_texts.select("key", explode("terms").alias("word")).withColumn(
        "broader", policy.generalise(col("word"))
    )
    term_forms = term_forms.withColumn("term", explode(array("word", "broader")))
    matches = stored_lookup(
        disclosing_terms.select("term", "entity"), "revealing-terms", "term"
    ).join(term_forms, "inner")
    matches = matches.join(
        pii_texts.select("key", explode("entities").alias("entity")),
        ["key", "entity"],
        "left_semi",
    )
    term_flags = matches.groupBy("key", "word", "broader").agg(
        expr("bool_or(term = word) AS reveals"),
        expr("bool_and(term != broader) AS broader_is_safe"),
    )
    replacement = struct(
        "word",
        when(col("broader_is_safe"), col("broader")).otherwise(REDACTION_PLACEHOLDER),
    )
    return (
        term_flags.filter("reveals")
        .groupBy("key")
        .agg(map_from_entries(collect_list(replacement)).alias("value"))
    )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact PII in ``text`` and add ``pii_spans``, the replacements and their offsets in the original text.

    Spans are ordered by kind (email, ip, card, phone, name, term) and then by start offset. Texts without
    spans, including null texts, are returned unchanged.
    """
    replacements = stored_lookup(
        _build_term_replacements(docs, policy),
        "term-edits",
        "key",
        weight=2 * size("value"),
    )
    temp_col = unused_column_name(docs)
    sanitise_udf = per_text_udf(
        _EntityTermExtractor(policy).sanitise,
        f"struct<spans: {SPANS_SCHEMA}, text: string>",
    )
    sanitised = with_lookup_column(
        docs, temp_col, xxhash64("text"), replacements
    ).withColumn(temp_col, sanitise_udf(text_or_empty(), temp_col))
    result = col(temp_col)
    return sanitised.withColumns(
        {"text": coalesce(result["text"], "text"), "pii_spans": result["spans"]}
    ).drop(temp_col)
