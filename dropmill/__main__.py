"""Entry point for ``python -m dropmill`` and ``spark-submit``."""

import sys

from dropmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
