"""CLI entry point for ``python -m voltledger`` and ``spark-submit``."""

import sys

from voltledger.cli import main

sys.exit(main())
