"""CLI entry point for ``python -m fleetkeeper`` and ``spark-submit``."""

import sys

from fleetkeeper.cli import main

if __name__ == "__main__":
    sys.exit(main())
