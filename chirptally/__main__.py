"""CLI entry point for ``python -m chirptally`` and ``spark-submit``."""

from chirptally.cli import main

if __name__ == "__main__":
    main()
