"""Entry point for `python -m stormsieve` and for `spark-submit`."""

import sys

from stormsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
