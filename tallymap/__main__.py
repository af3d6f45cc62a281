"""Entry point for ``python -m tallymap`` and ``spark-submit``."""

from tallymap.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
