"""Line-level deduplication by winnowing, using only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes each n-gram of lines and selects the minimum
hash in each window as a fingerprint. Two identical runs of lines that fill a window are guaranteed
to share a fingerprint. Each occurrence of a fingerprint is joined only to its first occurrence,
avoiding an all-pairs join, and the match is extended in both directions over adjacent line hashes.

A run may share only the fingerprint with that first occurrence and still be duplicated elsewhere.
A second pass matches such runs against each other in the same way, which makes the result exact.

A single line can be a whole paragraph, so a long passage may not fill a window. Every shorter run
that meets the word threshold therefore gets its own fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_position,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    forall,
    get,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flowgauge.functions.rows import pushdown_barrier, let, record
from flowgauge.llm.corpus import KEY_COLUMNS, Corpus
from flowgauge.llm.expressions import (
    WHITESPACE,
    has_word,
    index_range,
    split_lines,
    empty_array,
    remove_lines,
)
from flowgauge.operators.skew import salted_join
from flowgauge.storage import write_table

_LOCATION_COLUMNS = (*KEY_COLUMNS, "position")


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 3, gram_lines: int = 2, min_words: int = 50
) -> DataFrame:
    """Remove duplicate runs of whole lines, keeping the first occurrence.

    A run qualifies if it has at least ``min_lines`` lines or at least ``min_words`` words.
    Duplicates are detected both across and within documents. Lines are compared with leading and
    trailing whitespace trimmed. Blank lines are ignored when matching, and are removed if they fall
    inside a removed run. ``text`` is replaced, and these columns are added:

    - ``n_lines``: the number of non-blank lines in the original text.
    - ``removed_lines`` and ``n_removed``: the zero-based removed line numbers and their count.

    Every row is returned, even if its text becomes empty. Null, empty and short texts are unchanged,
    and long texts are not truncated. See :mod:`flowgauge.llm.corpus` for the handling of IDs, ties,
    duplicate rows, other columns and empty tables. ``gram_lines``, the number of lines per
    fingerprint, affects only performance.
    """
    if not 0 < gram_lines < min_lines:
        raise ValueError("gram_lines must be positive and less than min_lines")
    if min_words < 1:
        raise ValueError("min_words must be positive")
    corpus = Corpus.of(documents)
    keyed_df = corpus.keyed()
    lines_df = write_table(_hash_lines(keyed_df, min_words))
    fingerprints = _winnow(col("hashes"), min_lines, gram_lines)
    fingerprints_df = write_table(lines_df.select(*KEY_COLUMNS, inline(fingerprints)))
    duplicates_df = (
        _find_duplicate_runs(fingerprints_df, min_lines, gram_lines)
        .union(_find_duplicate_paragraphs(lines_df, min_lines, min_words))
        .groupBy(*KEY_COLUMNS)
        .agg(collect_set(struct("start", "end")).alias("runs"))
    )
    flagged_df = keyed_df.join(duplicates_df, list(KEY_COLUMNS), "left").withColumn(
        "doomed",
        pushdown_barrier(when(isnotnull("runs"), _runs_to_line_numbers(col("runs")))),
    )
    removed_lines = coalesce("doomed", empty_array("int"))
    return corpus.finish(
        flagged_df,
        text=remove_lines("text", col("doomed")),
        n_lines=size(F.filter(split_lines("text"), has_word)).cast("bigint"),
        n_removed=size(removed_lines).cast("bigint"),
        removed_lines=removed_lines,
    )


def _hash_lines(df: DataFrame, min_words: int) -> DataFrame:
    """Return the ``hashes`` and word counts (``words``) of each document's non-blank lines.

    Word counts are capped at ``min_words``, since any run containing such a line already qualifies.
    """

    def count_words(line: Column) -> Column:
        return size(split(line, f"[{WHITESPACE}]+", min_words))

    trimmed = transform(split_lines("text"), lambda line: btrim(line, lit(WHITESPACE)))
    non_blank = F.filter(trimmed, lambda line: line != "")
    return df.withColumn("lines", pushdown_barrier(non_blank)).select(
        *KEY_COLUMNS,
        transform("lines", lambda line: xxhash64(line)).alias("hashes"),
        transform("lines", count_words).alias("words"),
    )


def _winnow(hashes: Column, min_lines: int, gram_lines: int) -> Column:
    """Select each window's minimum n-gram hash, once, with the adjacent line hashes (nearest first)."""
    context_lines = min_lines - gram_lines

    def hash_gram(index: Column) -> Column:
        return xxhash64(*(hashes[index + offset] for offset in range(gram_lines)))

    def find_min_position(start: Column) -> Column:
        grams = (
            record(gram=hash_gram(start + offset), at=start + offset)
            for offset in range(context_lines + 1)
        )
        return least(*grams)["at"]

    def build_fingerprint(index: Column) -> Column:
        return record(
            fingerprint=hash_gram(index),
            position=index,
            before=array(
                *(get(hashes, index - 1 - offset) for offset in range(context_lines))
            ),
            after=array(
                *(
                    get(hashes, index + gram_lines + offset)
                    for offset in range(context_lines)
                )
            ),
        )

    min_positions = transform(
        index_range(size(hashes) - min_lines + 1), find_min_position
    )
    return transform(array_distinct(min_positions), build_fingerprint)


def _find_duplicate_runs(
    fingerprints_df: DataFrame, min_lines: int, gram_lines: int
) -> DataFrame:
    """Return possibly overlapping ``[start, end)`` ranges of non-blank lines covering all duplicate runs."""
    context_lines = min_lines - gram_lines
    position = col("position")
    left = col("left")
    right = col("right")
    extended_df = write_table(
        _join_first_occurrence(
            fingerprints_df, ["fingerprint"], "before", "after"
        ).select(
            *fingerprints_df.columns,
            _match_length("before").alias("left"),
            _match_length("after").alias("right"),
        )
    )
    matches_df = extended_df.filter(left + right >= context_lines).select(
        *KEY_COLUMNS,
        (position - left).alias("start"),
        (position + gram_lines + right).alias("end"),
    )

    def build_window(lines_before: int) -> Column:
        lines_after = context_lines - lines_before
        context_hashes = concat(
            F.slice("before", 1, lines_before), F.slice("after", 1, lines_after)
        )
        is_unmatched = (left < lines_before) | (right < lines_after)
        return record(
            position=position - lines_before,
            around=xxhash64(lit(lines_before), context_hashes),
            undecided=is_unmatched & forall(context_hashes, isnotnull),
        )

    windows = inline(array(*map(build_window, range(context_lines + 1))))
    unmatched_df = extended_df.select(*KEY_COLUMNS, "fingerprint", windows).filter(
        "undecided"
    )
    second_pass_df = _join_first_occurrence(unmatched_df, ["fingerprint", "around"])
    return matches_df.union(
        second_pass_df.select(*KEY_COLUMNS, position, position + min_lines)
    )


def _find_duplicate_paragraphs(
    lines_df: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return ``[start, end)`` ranges of duplicate runs that meet ``min_words`` but not ``min_lines``."""
    hashes = col("hashes")
    word_counts = col("words")
    position = col("position")

    def fingerprint_runs(width: int) -> Column:
        def has_min_words(index: Column) -> Column:
            return (
                sum(word_counts[index + offset] for offset in range(width)) >= min_words
            )

        def build_fingerprint(index: Column) -> Column:
            run_hashes = (hashes[index + offset] for offset in range(width))
            return record(
                fingerprint=xxhash64(*run_hashes), width=width, position=index
            )

        return transform(
            F.filter(index_range(size(hashes) - width + 1), has_min_words),
            build_fingerprint,
        )

    runs_df = lines_df.select(
        *KEY_COLUMNS, inline(concat(*map(fingerprint_runs, range(1, min_lines))))
    )
    duplicates_df = _join_first_occurrence(runs_df, ["fingerprint", "width"])
    return duplicates_df.select(
        *KEY_COLUMNS, position.alias("start"), (position + col("width")).alias("end")
    )


def _join_first_occurrence(
    df: DataFrame, join_keys: list[str], *payload_cols: str
) -> DataFrame:
    """Return all but the first occurrence of each key, with the first attached as struct ``earliest``."""
    first_df = (
        df.groupBy(*join_keys)
        .agg(
            F.min(struct(*_LOCATION_COLUMNS, *payload_cols)).alias("earliest"),
            count("*").alias("places"),
        )
        .filter(col("places") > 1)
    )
    joined_df = salted_join(
        df, first_df, join_keys, _LOCATION_COLUMNS, row_count="places"
    )
    return joined_df.filter(
        struct(*_LOCATION_COLUMNS, *payload_cols) != col("earliest")
    )


def _match_length(context_col: str) -> Column:
    """Count the leading line hashes in ``context_col`` that match those of the first occurrence."""
    mismatches = zip_with(
        context_col, f"earliest.{context_col}", lambda x, y: coalesce(x != y, lit(True))
    )
    return (array_position(array_append(mismatches, True), True) - 1).cast("int")


def _runs_to_line_numbers(runs: Column) -> Column:
    """Convert ranges of non-blank lines to the sorted line numbers they span in ``text``."""
    non_blank = array_compact(
        transform(split_lines("text"), lambda line, index: when(has_word(line), index))
    )

    def expand_runs(line_numbers: Column) -> Column:
        return transform(
            runs,
            lambda run: sequence(line_numbers[run.start], line_numbers[run.end - 1]),
        )

    return sort_array(array_distinct(flatten(let(non_blank, expand_runs))))
