"""CLI entry point for ``python -m skytables`` and spark-submit."""

import sys

from skytables.cli import main

if __name__ == "__main__":
    sys.exit(main())
