"""CLI entry point for ``python -m turnwise`` and ``spark-submit turnwise/__main__.py``."""

import sys

from turnwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
