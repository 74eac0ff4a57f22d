"""Entry point for ``python -m lorehouse`` and ``spark-submit``."""

from lorehouse.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
