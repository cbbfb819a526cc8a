"""CLI entry point for ``python -m tellerline`` and ``spark-submit``."""

from tellerline.cli import main

if __name__ == "__main__":
    main()
