"""Run one of the text jobs on a corpus folder, and write its result as Parquet."""

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import jobs
from starloom.session import start_session

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "page-texts": jobs.page_texts,
    "languages": jobs.languages,
    "quality": jobs.quality,
    "toxicity": jobs.toxicity,
    "near-duplicates": jobs.near_duplicates,
    "fingerprint-duplicates": jobs.fingerprint_duplicates,
    "repeats": jobs.repeats,
    "contamination": jobs.contamination,
    "likelihood": jobs.likelihood,
    "tokens": jobs.tokens,
}


def main(argv: Sequence[str] | None = None, offered: Mapping[str, Job] = JOBS) -> None:
    """Run the selected job. Fails if the output directory already exists, rather than overwriting it."""
    parser = argparse.ArgumentParser(description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in offered.items():
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument(
            "corpus", help="the folder with documents.parquet and the other tables"
        )
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    offered[args.job](start_session(), args.corpus).write.parquet(args.output)
