"""License detection by sentence matching (based on German, Manabe and Inoue, 2010).

Sentences are normalized and mapped to the identifiers of known license sentences. Rules are then
applied in order to the identifier sequence, so a license matches only if its clauses appear in the
expected order. All processing is row-local, uses built-in functions and requires no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    trim,
    when,
)

from flowgauge.functions.numbers import any_of
from flowgauge.functions.rows import pushdown_barrier, let
from flowgauge.llm.corpus import Corpus
from flowgauge.llm.expressions import empty_array, null_to_empty
from flowgauge.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    DEFAULT_CATALOG,
    GRANT_PATTERN,
    Catalog,
)

# A single line break is not a sentence boundary, because notices are usually wrapped. Neither are
# the periods in 'License, v. 2.0' and 'provided by Example Inc. "as is"'.
_SENTENCE_BREAK = r"[.!?](?<!\bv\.|\bver\.)\s(?!\W{0,4}as is\b)|\n[^\w\n]*+\n"

# Applied in this order; "GPL-2.0+" becomes "gpl 2 0 or later".
_NORMALIZATIONS = {"licenc": "licens", r"(?<=\d)\+": " or later", "[^a-z0-9]+": " "}

# An unrecognized sentence containing these terms is reported as unknown and interrupts rule matches.
_LEGAL_TERMS_PATTERN = r"\b(?:licens|copyright|redistribut)"
UNKNOWN = "unknown"


def scan_licenses(
    documents: DataFrame, catalog: Catalog = DEFAULT_CATALOG
) -> DataFrame:
    """Detect license statements anywhere in each document's text and add these columns:

    - ``license_sentences``: the identifiers of the legal sentences, in order. A sentence that grants
      a license by name is ``grant:<license>``, and an unrecognized one is ``unknown``.
    - ``licenses``: the distinct licenses matched by the rules, in order of appearance. "All rights
      reserved" alone counts only if no other license is found, since many open licenses include it.
    - ``license_category``: the most restrictive category among those licenses. Defaults to
      ``unknown`` if there are legal sentences, and ``none`` otherwise.

    Rows are processed independently, regardless of ID. Null and empty texts produce empty arrays and
    ``none``. See :mod:`flowgauge.llm.corpus` for the handling of other columns and empty tables.
    """
    corpus = Corpus.of(documents)
    sentence_ids = let(
        lower(null_to_empty("text")), lambda text: _classify_sentences(text, catalog)
    )
    df = corpus.rows.withColumn("sentences", pushdown_barrier(sentence_ids))
    df = df.withColumn(
        "licenses", pushdown_barrier(_apply_rules(col("sentences"), catalog))
    )

    def match_category(category: str) -> Column:
        license_ids = [
            entry.identifier for entry in catalog.licenses if entry.category == category
        ]
        return when(
            arrays_overlap("licenses", lit(license_ids).cast("array<string>")), category
        )

    default_category = when(size("sentences") > 0, UNKNOWN).otherwise("none")
    return corpus.finish(
        df,
        licenses="licenses",
        license_category=coalesce(*map(match_category, CATEGORIES), default_category),
        license_sentences="sentences",
    )


def _classify_sentences(text: Column, catalog: Catalog) -> Column:
    """Return the identifiers of the legal sentences in a lowercase text."""
    names_pattern = "|".join(entry.name for entry in catalog.licenses)
    phrase_pattern = rf"\b(?:{'|'.join(catalog.sentences.values())}|{GRANT_PATTERN}(?:{names_pattern}))\b"
    # Each extracted phrase is a known sentence or a grant, so end-anchored patterns can classify it.
    patterns_by_id = {
        **{name: rf"\A(?:{pattern})\z" for name, pattern in catalog.sentences.items()},
        **{
            f"grant:{entry.identifier}": rf" (?:{entry.name})\z"
            for entry in catalog.licenses
        },
    }

    def has_keyword(column: Column) -> Column:
        return any_of(column.contains(keyword) for keyword in catalog.keywords)

    def classify_phrase(phrase: Column) -> Column:
        return coalesce(
            *(
                when(phrase.rlike(pattern), name)
                for name, pattern in patterns_by_id.items()
            )
        )

    def extract_ids(sentence: Column) -> Column:
        """Return all identifiers in a sentence. Unpunctuated lines merge, so there may be several."""
        phrases = regexp_extract_all(sentence, lit(phrase_pattern), 0)
        fallback = when(sentence.rlike(_LEGAL_TERMS_PATTERN), lit([UNKNOWN])).otherwise(
            array()
        )
        matched_ids = transform(phrases, classify_phrase)
        return let(
            matched_ids, lambda ids: when(size(ids) > 0, ids).otherwise(fallback)
        )

    normalized = transform(
        F.filter(split(text, _SENTENCE_BREAK), has_keyword), _normalize_sentence
    )
    sentence_ids = flatten(transform(normalized, extract_ids))
    return when(has_keyword(text), sentence_ids).otherwise(empty_array("string"))


def _normalize_sentence(sentence: Column) -> Column:
    """Normalize spelling and strip punctuation, including comment markers, quotes and line breaks."""
    for pattern, replacement in _NORMALIZATIONS.items():
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _apply_rules(sentence_ids: Column, catalog: Catalog) -> Column:
    """Return the licenses found. Each rule replaces its matches with a grant, so later rules skip them."""
    id_sequence = concat_ws(" ", lit(""), sentence_ids)
    for rule in catalog.rules:
        clause_patterns = (
            rf"(?: {clause.rstrip('?')}\b){'?' * clause.endswith('?')}"
            for clause in rule.sentences.split()
        )
        id_sequence = regexp_replace(
            id_sequence, "".join(clause_patterns), f" grant:{rule.license}"
        )
    has_rights_reserved = array_contains(sentence_ids, "rights_reserved")
    fallback = when(has_rights_reserved, lit([ALL_RIGHTS_RESERVED])).otherwise(
        empty_array("string")
    )
    return let(
        array_distinct(regexp_extract_all(id_sequence, lit(r"grant:(\S+)"))),
        lambda licenses: when(size(licenses) > 0, licenses).otherwise(fallback),
    )
