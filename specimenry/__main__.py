"""``python -m specimenry``: list or run the ready-made jobs."""

import sys

from specimenry.cli import main

sys.exit(main())
