"""Entry point for ``python -m shiftledger``."""

import sys

from shiftledger.cli import main

sys.exit(main())
