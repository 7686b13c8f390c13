"""Entry point for ``python -m docfill`` and for ``spark-submit``."""

import sys

from docfill.cli import main

if __name__ == "__main__":
    sys.exit(main())
