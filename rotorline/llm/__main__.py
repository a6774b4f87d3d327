"""Run a built-in corpus job and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from rotorline.llm import jobs
from rotorline.session import build_session, tune_shuffle_partitions
from rotorline.sources.folders import Folder


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m rotorline.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if inspect.getmodule(job) is jobs and not name.startswith("_"):
            doc = inspect.getdoc(job)
            subparser = subparsers.add_parser(
                name, help=doc.splitlines()[0], description=doc
            )
            subparser.add_argument(
                "corpus", help="the folder with documents, labels and benchmark"
            )
            subparser.add_argument("output", help="a new Parquet folder for the result")
            for param_name in list(inspect.signature(job).parameters)[2:]:
                subparser.add_argument(f"--{param_name.replace('_', '-')}")
            subparser.set_defaults(job=job)

    options = vars(parser.parse_args(argv))
    master, job, corpus, output = map(
        options.pop, ("master", "job", "corpus", "output")
    )
    spark = build_session(master)
    tune_shuffle_partitions(spark, Folder(spark, f"{corpus}/documents.parquet").size())
    job(spark, corpus, **options).write.parquet(output)


if __name__ == "__main__":
    main()
