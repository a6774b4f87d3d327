"""CLI entry point for ``python -m rotorline`` and ``spark-submit``."""

from rotorline.cli import main

if __name__ == "__main__":
    main()
