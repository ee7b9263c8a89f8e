"""Entry point for ``python -m civiclake`` and ``spark-submit``."""

from civiclake.cli import main

if __name__ == "__main__":
    main()
