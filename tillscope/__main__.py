"""Run a job with ``python -m tillscope``, or pass this file to ``spark-submit``."""

import sys

from tillscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
