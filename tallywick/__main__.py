"""CLI entry point for ``python -m tallywick`` and ``spark-submit``."""

import sys

from tallywick.cli import main

sys.exit(main())
