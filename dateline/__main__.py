"""CLI entry point for ``python -m dateline`` and ``spark-submit dateline/__main__.py``."""

from dateline.cli import main

main()
