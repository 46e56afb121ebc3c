"""Command-line entry point for the corpus operators."""

import sys

from fareline.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
