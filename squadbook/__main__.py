"""CLI entry point for ``python -m squadbook`` and ``spark-submit``."""

from squadbook.cli import main

if __name__ == "__main__":
    main()
