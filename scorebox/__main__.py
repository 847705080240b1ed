"""Entry point for ``python -m scorebox``."""

from scorebox.cli import main

main()
