"""CLI entry point for `python -m rosterlake` and `spark-submit`."""

import sys

from rosterlake.cli import main

sys.exit(main())
