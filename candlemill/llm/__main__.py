"""Run one corpus query over a folder of tables: python -m candlemill.llm <query> --inputs <folder> --output <folder>"""

import argparse
from collections.abc import Sequence

from candlemill.llm.queries import QUERIES
from candlemill.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query given on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="candlemill.llm", description="Prepare a corpus for training."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--inputs", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
