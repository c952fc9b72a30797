"""Entry point for ``python -m stockpot`` and for ``spark-submit``."""

from stockpot.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
