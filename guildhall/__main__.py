"""Entry point for ``python -m guildhall`` and ``spark-submit``."""

import sys

from guildhall.cli import main

if __name__ == "__main__":
    sys.exit(main())
