"""Run the CLI with `python -m candlemill`, or pass this file to `spark-submit`."""

import sys

from candlemill.cli import main

if __name__ == "__main__":
    sys.exit(main())
