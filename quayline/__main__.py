"""CLI entry point for ``python -m quayline`` and ``spark-submit``."""

import sys

from quayline.cli import main

if __name__ == "__main__":
    sys.exit(main())
