"""Entry point for ``python -m careatlas``."""

from careatlas.cli import main

main()
