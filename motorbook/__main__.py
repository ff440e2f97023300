"""Entry point for ``python -m motorbook`` and ``spark-submit motorbook/__main__.py``."""

import sys

from motorbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
