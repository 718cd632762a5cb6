"""Entry point for `python -m casewire` and `spark-submit`."""

import sys

from casewire.cli import main

sys.exit(main())
