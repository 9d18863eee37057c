"""Entry point for ``python -m tallyline``."""

from tallyline.cli import main

main()
