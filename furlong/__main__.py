"""CLI entry point. Run `python -m furlong`, or pass this file to `spark-submit`."""

import sys

from furlong.cli import main

if __name__ == "__main__":
    sys.exit(main())
