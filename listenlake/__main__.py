"""CLI entry point for ``python -m listenlake`` and ``spark-submit``."""

from listenlake.cli import main

main()
