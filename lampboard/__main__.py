"""CLI entry point: ``python -m lampboard`` or ``spark-submit lampboard/__main__.py``."""

import sys

from lampboard.cli import main

if __name__ == "__main__":
    sys.exit(main())
