"""CLI entry point for ``python -m fundlens`` and ``spark-submit``."""

from fundlens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
