"""Run a corpus job on a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from tallyhouse.llm import jobs
from tallyhouse.session import build_session

# Maps each job to the CLI options it accepts in addition to the data directory.
_JOBS = {
    jobs.page_texts: (),
    jobs.chat_transcripts: (),
    jobs.secret_report: ("--ledger-dir",),
    jobs.license_report: (),
    jobs.toxicity_report: (),
    jobs.likelihood_report: ("--vocabulary-file",),
    jobs.exact_duplicate_report: (),
    jobs.near_duplicate_report: (),
    jobs.contamination_report: (),
    jobs.source_mix_report: (),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, options in _JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, dest="data_dir", help="the tables' folder"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        for option in options:
            subparser.add_argument(option)

    args = vars(parser.parse_args(argv))
    job, master, output = (args.pop(name) for name in ("job", "master", "output"))
    job(build_session(master), **args).write.parquet(output)


if __name__ == "__main__":
    main()
