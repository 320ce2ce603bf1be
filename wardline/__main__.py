"""CLI entry point for `python -m wardline` and `spark-submit`."""

import sys

from wardline.cli import main

sys.exit(main())
