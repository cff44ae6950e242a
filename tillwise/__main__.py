"""Command-line entry point. Run ``python -m tillwise`` or pass this file to ``spark-submit``."""

import sys

from tillwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
