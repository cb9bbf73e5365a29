"""Entry point for ``python -m hazemill`` and ``spark-submit``."""

import sys

from hazemill.cli import main

sys.exit(main())
