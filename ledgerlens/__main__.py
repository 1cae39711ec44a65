"""CLI entry point for ``python -m ledgerlens`` and ``spark-submit``."""

import sys

from ledgerlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
