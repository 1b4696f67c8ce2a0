"""Run one corpus job on a folder of tables, and write its result as a new Parquet table."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from flowgauge.llm import plans
from flowgauge.session import build_session
from flowgauge.storage import scratch_space

JOBS = {
    job.__name__: job
    for job in (
        plans.passage_dedup,
        plans.line_dedup,
        plans.quality_verdicts,
        plans.personal_data,
        plans.near_duplicates,
        plans.chat_texts,
        plans.packed_pieces,
        plans.quality_scores,
        plans.document_licenses,
        plans.benchmark_overlap,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the job."""
    parser = argparse.ArgumentParser(prog="flowgauge.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="folder of the corpus tables")
    parser.add_argument("output", help="new Parquet table for the result")
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_space(spark):
        JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
