"""Run a built-in report on a corpus folder: ``python -m kerbflow.llm NAME --data FOLDER``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from kerbflow.llm.queries import REPORTS
from kerbflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Show the first rows of a report, or write the full result to Parquet."""
    reports = {report.__name__: report for report in REPORTS}
    parser = ArgumentParser(
        prog="python -m kerbflow.llm", description="Reports on a text corpus."
    )
    parser.add_argument("name", choices=reports)
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="the corpus folder"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    args = parser.parse_args(argv)
    df = reports[args.name](build_session(f"kerbflow-{args.name}"), args.data)
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=False)


if __name__ == "__main__":
    main()
