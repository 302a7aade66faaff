"""Run one corpus query: `python -m ladderlog.llm NAME CORPUS OUTPUT`."""

import argparse
from collections.abc import Sequence

from ladderlog.catalog import get_module_queries
from ladderlog.llm import queries
from ladderlog.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="ladderlog.llm", description="Prepare training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in get_module_queries(queries).items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("corpus", help="folder of input tables")
        subparser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    args.query(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
