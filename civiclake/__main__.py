"""CLI entry point for `python -m civiclake` and `spark-submit`."""

import sys

from civiclake.cli import main

if __name__ == "__main__":
    sys.exit(main())
