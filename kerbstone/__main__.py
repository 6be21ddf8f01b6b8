"""Entry point for ``python -m kerbstone`` and ``spark-submit kerbstone/__main__.py``."""

import sys

from kerbstone.cli import main

sys.exit(main())
