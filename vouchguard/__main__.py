"""Entry point for ``python -m vouchguard`` and for ``spark-submit``."""

import sys

from vouchguard.cli import main

if __name__ == "__main__":
    sys.exit(main())
