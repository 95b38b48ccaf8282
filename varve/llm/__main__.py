"""Command-line entry point for the corpus queries: ``python -m varve.llm QUERY --data-dir FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from varve.llm import queries
from varve.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in queries.QUERIES}
    parser = argparse.ArgumentParser(
        "varve.llm",
        description="Apply a corpus operator to a folder of tables.",
        epilog="queries:\n"
        + "\n".join(
            f"  {name}\n      {inspect.getdoc(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query",
        choices=queries_by_name,
        metavar="QUERY",
        help="one of the queries below",
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder with a <table>.parquet per input"
    )
    parser.add_argument(
        "--output", help="a new Parquet folder for the result; else it is shown"
    )
    args = parser.parse_args(argv)
    result = queries_by_name[args.query](
        build_session(f"varve {args.query}"), args.data_dir
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
