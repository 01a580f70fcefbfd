"""CLI entry point for ``python -m wardpulse`` and ``spark-submit``."""

from wardpulse.cli import main

if __name__ == "__main__":
    main()
