"""Run a predefined corpus query and write its result: ``python -m kerbstone.llm --help``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from kerbstone.llm import queries
from kerbstone.session import build_session
from kerbstone.sources.data_folder import write_table


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="kerbstone.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if (
            query.__module__ == queries.__name__
            and "corpus_dir" in query.__annotations__
        ):
            summary = inspect.getdoc(query).splitlines()[0]
            subparser = subparsers.add_parser(name, help=summary.replace("%", "%%"))
            subparser.set_defaults(query=query)
            subparser.add_argument("corpus_dir")
            subparser.add_argument("output_dir", help=f"gets the table {name}.parquet")
            subparser.add_argument(
                "--master", help="Spark master, if not started by spark-submit"
            )
    args = parser.parse_args(argv)
    result = args.query(build_session(args.master), args.corpus_dir)
    write_table(result, args.output_dir, args.query.__name__)


if __name__ == "__main__":
    main()
