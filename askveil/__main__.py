"""CLI entry point: ``python -m askveil --help``."""

from askveil.cli import main

main()
