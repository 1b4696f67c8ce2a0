"""Rule-based quality filtering by cross-document line frequency, using only Spark built-ins.

Menus, footers and cookie notices repeat across many pages of a host. Lines are normalised and
hashed, and their document frequency is computed per host. Lines above the limits are removed as
boilerplate, and documents with too little remaining text are rejected. The counts shuffle only
hashes, and texts are not shuffled at all unless the caller reads ``text``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_size,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from flowgauge.functions.rows import pushdown_barrier, let, record
from flowgauge.llm.corpus import KEY_COLUMNS, Corpus
from flowgauge.llm.expressions import (
    WORD_PATTERN,
    has_word,
    index_range,
    split_lines,
    null_to_empty,
    remove_lines,
)
from flowgauge.operators.skew import salted_join
from flowgauge.storage import write_table

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate if it appears in more than ``max_line_documents`` documents of a host and
    in more than ``max_line_percent`` of them. Above ``line_documents_ceiling`` documents it is
    boilerplate regardless of percentage, which caps the threshold for large hosts. Keep the ceiling
    above the size of a near-duplicate group, or all its documents will lose their shared lines.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` of them in
    repeated word trigrams. It also fails if boilerplate removal leaves fewer than ``min_words``
    words or removes more than ``max_removed_percent`` of its words.
    """

    max_line_documents: int = 4
    max_line_percent: float = 0.5
    max_removed_percent: float = 50
    min_words: int = 50
    max_repeat_percent: float = 50
    line_documents_ceiling: int = 200


DEFAULT_LIMITS = QualityLimits()


def apply_quality_rules(
    documents: DataFrame, host: str = "source", limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and flag documents that pass the rules.

    Lines are compared after lowercasing, normalising numbers and collapsing whitespace. Documents
    with identical text count once, so a heavily duplicated page is not mistaken for boilerplate and
    removed from every copy. All rows are returned, with these columns computed on the original text:

    - ``n_words`` and ``word_chars``: words split on ASCII whitespace, and their total code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in trigrams that occur more than once.
    - ``base_failed``: whether the text is too short or too repetitive.
    - ``n_removed_lines`` and ``n_removed_words``: the amount of boilerplate removed.
    - ``kept``: not ``base_failed``, and enough text remains after boilerplate removal.

    Null and empty texts are left unchanged, get 0 for all counts and are not kept. Long texts are
    not truncated. Null hosts are grouped as one host. See :mod:`flowgauge.llm.corpus` for how ids,
    duplicate rows, other columns and empty tables are handled.
    """
    corpus = Corpus.of(documents, host=host)
    keyed_df = corpus.keyed(col("host"))
    stats_df = keyed_df.withColumn(
        "counted", pushdown_barrier(_compute_statistics(col("text")))
    ).join(_find_boilerplate(keyed_df, limits), list(KEY_COLUMNS), "left")
    stat_columns = {name: col(f"counted.{name}").cast("bigint") for name in STATISTICS}
    n_words = stat_columns["n_words"]
    n_removed_words = zeroifnull("removed_words")
    is_repetitive = (
        100 * stat_columns["n_repeat_words"] > limits.max_repeat_percent * n_words
    )
    base_failed = (n_words < limits.min_words) | is_repetitive
    too_much_removed = 100 * n_removed_words > limits.max_removed_percent * n_words
    boilerplate_failed = too_much_removed | (
        n_words - n_removed_words < limits.min_words
    )
    return corpus.finish(
        stats_df,
        text=remove_lines("text", col("removed_lines")),
        **stat_columns,
        base_failed=base_failed,
        n_removed_lines=zeroifnull(array_size("removed_lines")).cast("bigint"),
        n_removed_words=n_removed_words,
        kept=~base_failed & ~boilerplate_failed,
    )


def _find_boilerplate(keyed_df: DataFrame, limits: QualityLimits) -> DataFrame:
    """Return the boilerplate line numbers and word count for each document that has boilerplate."""
    normalised_line = regexp_replace(lower(array_join("words", " ")), "[0-9]+", "0")
    lines_df = write_table(
        keyed_df.withColumns({"host": xxhash64("host"), "page": xxhash64("text")})
        .select(
            *KEY_COLUMNS,
            "host",
            "page",
            posexplode(split_lines("text")).alias("number", "line"),
        )
        .withColumn(
            "words", pushdown_barrier(regexp_extract_all("line", lit(WORD_PATTERN), 0))
        )
        .filter(size("words") > 0)
        .withColumns({"line": xxhash64(normalised_line), "words": size("words")})
    )
    n_pages = count_distinct("page")
    host_stats_df = lines_df.groupBy("host").agg(
        n_pages.alias("host_pages"), count("*").alias("host_lines")
    )
    exceeds_ceiling = col("pages") > limits.line_documents_ceiling
    exceeds_percent = 100 * col("pages") > limits.max_line_percent * col("host_pages")
    candidates_df = (
        lines_df.groupBy("host", "line")
        .agg(n_pages.alias("pages"), count("*").alias("uses"))
        .filter((col("pages") > limits.max_line_documents) | exceeds_ceiling)
    )
    boilerplate_df = write_table(
        salted_join(
            candidates_df, host_stats_df, ["host"], ["line"], row_count="host_lines"
        )
        .filter(exceeds_percent | exceeds_ceiling)
        .select("host", "line", "uses")
    )
    removed_lines = collect_set(struct("number", "words"))
    n_removed_words = aggregate(
        removed_lines["words"], lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        salted_join(
            lines_df,
            boilerplate_df,
            ["host", "line"],
            [*KEY_COLUMNS, "number"],
            row_count="uses",
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            removed_lines["number"].alias("removed_lines"),
            n_removed_words.alias("removed_words"),
        )
    )


def _compute_statistics(text: Column) -> Column:
    def count_duplicates(items: Column) -> Column:
        return size(items) - size(array_distinct(items))

    def build_statistics(words: Column) -> Column:
        return record(
            n_words=size(words),
            word_chars=length(concat_ws("", words)),
            n_symbols=regexp_count(null_to_empty(text), lit(_SYMBOL)),
            n_dup_lines=let(F.filter(split_lines(text), has_word), count_duplicates),
            n_repeat_words=_words_in_repeated_windows(words),
        )

    return let(
        regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0), build_statistics
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting a text's n-grams by hash makes duplicates adjacent, so no shuffle is needed.
    """

    def build_ngram(start: Column) -> Column:
        ngram_words = (words[start + offset] for offset in range(_REPEAT_WINDOW))
        return record(hash=xxhash64(*ngram_words), start=start)

    def filter_repeated(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram.hash == get(sorted_ngrams, i - 1).hash)
            | (ngram.hash == get(sorted_ngrams, i + 1).hash),
        )

    ngrams = transform(index_range(size(words) - _REPEAT_WINDOW + 1), build_ngram)
    covered_positions = transform(
        let(sort_array(ngrams), filter_repeated),
        lambda ngram: sequence(ngram.start, ngram.start + (_REPEAT_WINDOW - 1)),
    )
    return size(array_distinct(flatten(covered_positions)))
