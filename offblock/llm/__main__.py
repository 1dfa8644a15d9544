"""Run a ready-made corpus query over a folder of tables, and store its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from offblock.llm import plans
from offblock.plans.catalog import get_module_queries
from offblock.session import build_session
from offblock.sources.folders import fail_if_exists
from offblock.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected query."""
    parser = ArgumentParser(prog="python -m offblock.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in get_module_queries(plans).items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("tables", help="folder of Parquet tables")
        subparser.add_argument("output", help="output folder, which must not exist")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session()
    fail_if_exists(spark, args.output)
    write_table(args.query(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
