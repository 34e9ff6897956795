"""CLI entry point for ``python -m basketflow`` and ``spark-submit basketflow/__main__.py``."""

import sys

from basketflow.cli import main

sys.exit(main())
