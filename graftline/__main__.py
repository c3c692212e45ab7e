"""CLI entry point for ``python -m graftline`` and spark-submit."""

import sys

from graftline.cli import main

sys.exit(main())
