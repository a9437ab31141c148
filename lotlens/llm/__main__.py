"""CLI entry point for ``python -m lotlens.llm JOB SOURCE``."""

from lotlens.cli import main
from lotlens.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
