"""Entry point for ``python -m tellerlake`` and for ``spark-submit``."""

import sys

from tellerlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
