"""Entry point for ``python -m shelftrace`` and ``spark-submit``."""

from shelftrace.cli import main

main()
