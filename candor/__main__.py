"""CLI entry point for ``python -m candor`` and ``spark-submit``."""

from candor.cli import main

if __name__ == "__main__":
    main()
