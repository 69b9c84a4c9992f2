"""CLI entry point for ``python -m cricflow``."""

import sys

from cricflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
