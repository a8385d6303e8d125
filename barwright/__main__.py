"""CLI entry point: ``python -m barwright``."""

from barwright.cli import main

main()
