"""Entry point for ``python -m dayledger`` and ``spark-submit``."""

import sys

from dayledger.cli import main

sys.exit(main())
