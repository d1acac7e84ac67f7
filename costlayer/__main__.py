"""``python -m costlayer``: see :mod:`costlayer.cli`."""

import sys

from costlayer.cli import main

sys.exit(main())
