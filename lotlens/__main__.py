"""CLI entry point for ``python -m lotlens`` and ``spark-submit``."""

from lotlens.cli import main

if __name__ == "__main__":
    main()
