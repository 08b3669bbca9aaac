"""CLI entry point. Run with `python -m fundscope`, or pass this file to spark-submit."""

import sys

from fundscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
