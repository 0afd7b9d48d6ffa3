"""Entry point for ``python -m lendloom`` and ``spark-submit``."""

import sys

from lendloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
