"""CLI entry point for ``python -m demandlab`` and spark-submit."""

import sys

from demandlab.cli import main

if __name__ == "__main__":
    sys.exit(main())
