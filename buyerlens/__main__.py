"""Entry point for ``python -m buyerlens`` and ``spark-submit``."""

import sys

from buyerlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
