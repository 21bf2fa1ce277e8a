"""Run one corpus operator over the tables of a data folder, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from reelmill.llm import queries
from reelmill.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m reelmill.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument(
                "data", help="the folder with documents.parquet and other tables"
            )
            subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = session_builder(f"reelmill {args.name}").getOrCreate()
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
