"""Entry point for ``python -m reelkin`` and ``spark-submit``."""

import sys

from reelkin.cli import main

sys.exit(main())
