"""CLI entry point. Run ``python -m skillpanel`` or pass this file to ``spark-submit``."""

import sys

from skillpanel.cli import main

sys.exit(main())
