"""CLI entry point for ``python -m seatsweep`` and ``spark-submit``."""

from seatsweep.cli import main

if __name__ == "__main__":
    main()
