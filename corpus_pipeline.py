"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of the corpus tables. Every stage but the last preserves the schema of
``docs``: extra columns pass through regardless of name, and ``n_chars`` stays in sync with the
text. Empty input produces empty output. See :mod:`flowgauge.llm.corpus` for how null ids, ties and
duplicate rows are handled.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    format_string,
    length,
    xxhash64,
    zeroifnull,
)

from flowgauge.llm.corpus import Corpus
from flowgauge.llm.decontamination import decontaminate
from flowgauge.llm.expressions import has_word
from flowgauge.llm.line_dedup import remove_repeated_lines
from flowgauge.llm.packing import pack_documents
from flowgauge.llm.plans import PACKING_RULES, read_table, tokenizer_file
from flowgauge.llm.quality_rules import apply_quality_rules
from flowgauge.llm.simhash import drop_near_duplicates
from flowgauge.session import build_session
from flowgauge.storage import glob, literal_path, scratch_space, new_work_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop documents that are null, empty or fail a quality rule."""
    return _apply_text_operator(docs, lambda df: apply_quality_rules(df).filter("kept"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and drop documents left without content.

    Documents whose text was already null or empty are kept.
    """
    has_content = (col("n_removed") == 0) | has_word(col("text"))
    return _apply_text_operator(
        docs, lambda df: remove_repeated_lines(df).filter(has_content)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group. Null and empty texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote the benchmark. Null and empty texts are kept.

    The whole document is dropped because text near a quoted question often contains the answer.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    corpus = Corpus.of(docs)
    return corpus.finish(
        decontaminate(corpus.rows, benchmark).filter(~col("contaminated"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's tokens into sequence segments. Null or empty text yields one end token."""
    return pack_documents(docs, tokenizer_file(), PACKING_RULES)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run :func:`write_stages` in ``output`` or a new work directory; return the packed table."""
    *_, packed_path = write_stages(
        spark, sf_dir, output or new_work_dir(spark, "pipeline")
    ).values()
    return spark.read.parquet(literal_path(packed_path))


def write_stages(spark: SparkSession, sf_dir: str, output: str) -> dict[str, str]:
    """Run all stages on ``documents`` and return each stage's Parquet output path.

    To resume an interrupted run, rerun with the same ``output``. Completed stages are reused unless
    a file in ``documents`` or ``benchmark`` has changed. Each stage attempt writes to its own
    directory and is complete once Spark writes ``_SUCCESS``. Nothing in ``output`` is overwritten
    or deleted; a stage's temporary tables are removed as soon as it ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_paths = {}
    fingerprint = _table_fingerprint(docs) + _table_fingerprint(
        read_table(spark, sf_dir, "benchmark")
    )
    for name, stage in STAGES:
        attempt_prefix = f"{output}/{name}/input-{fingerprint}/attempt-"
        if success_markers := glob(spark, f"{literal_path(attempt_prefix)}*/_SUCCESS"):
            stage_paths[name] = min(success_markers).removesuffix("/_SUCCESS")
        else:
            stage_paths[name] = attempt_prefix + uuid.uuid4().hex
            with scratch_space(spark):
                stage(spark, docs, sf_dir).write.parquet(stage_paths[name])
        docs = spark.read.parquet(literal_path(stage_paths[name]))
    return stage_paths


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="folder of the corpus tables")
    parser.add_argument("output", help="folder for the tables of all stages")
    options = parser.parse_args(argv)
    spark = build_session()
    for name, path in write_stages(spark, options.data_dir, options.output).items():
        print(name, spark.read.parquet(literal_path(path)).count(), path, sep="\t")


def _table_fingerprint(table: DataFrame) -> str:
    """Hash a table's file names, sizes and modification times without reading data columns."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("name", "size", "modification_time")
    )
    file_hashes = table.select(xxhash64(*metadata_cols).alias("file")).distinct()
    return file_hashes.agg(format_string("%016x", zeroifnull(bit_xor("file")))).first()[
        0
    ]


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator``, recompute ``n_chars`` and restore the schema of ``docs``."""
    corpus = Corpus.of(docs, source="source", n_chars="n_chars")
    return corpus.finish(
        operator(corpus.rows).withColumn("n_chars", length("text").cast("long"))
    )


if __name__ == "__main__":
    main()
