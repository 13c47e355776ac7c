"""Entry point for ``python -m shelfmate`` and ``spark-submit``."""

import sys

from shelfmate.cli import main

if __name__ == "__main__":
    sys.exit(main())
