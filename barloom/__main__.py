"""CLI entry point for ``python -m barloom``."""

import sys

from barloom.cli import main

sys.exit(main())
