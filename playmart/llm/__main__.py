"""Run one corpus operator on a corpus folder and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from playmart.llm import queries
from playmart.session import build_session

QUERIES = {
    name: query
    for name, query in vars(queries).items()
    if inspect.getmodule(query) is queries
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="playmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "corpus", help="the folder with documents.parquet and its companion tables"
        )
        subparser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    QUERIES[options.name](build_session(), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
