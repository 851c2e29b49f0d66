"""Entry point for ``python -m plantlake``. See ``plantlake.cli``."""

from plantlake.cli import main

raise SystemExit(main())
