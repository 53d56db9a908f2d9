"""Entry point for ``python -m gapcast`` and ``spark-submit``."""

import sys

from gapcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
