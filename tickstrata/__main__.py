"""CLI entry point for ``python -m tickstrata`` and ``spark-submit``."""

from tickstrata.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
