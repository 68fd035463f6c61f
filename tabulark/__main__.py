"""CLI entry point for ``python -m tabulark`` and ``spark-submit``."""

from tabulark.cli import main

if __name__ == "__main__":
    main()
