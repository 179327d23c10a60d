"""Entry point for ``python -m logkiln``. This file can also be passed to ``spark-submit``."""

import sys

from logkiln.cli import main

if __name__ == "__main__":
    sys.exit(main())
