"""Entry point for ``python -m keymend``. This file can also be passed to ``spark-submit``."""

import sys

from keymend.cli import main

sys.exit(main())
