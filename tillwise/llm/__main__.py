"""Command-line entry point for the corpus jobs: ``python -m tillwise.llm JOB DATA_DIR``."""

import sys

from tillwise.cli import main
from tillwise.llm.queries import JOBS

if __name__ == "__main__":
    sys.exit(main(offered={job.__name__: job for job in JOBS}))
