"""Entry point for ``python -m ringworthy`` and ``spark-submit``."""

import sys

from ringworthy.cli import main

sys.exit(main())
