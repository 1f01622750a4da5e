"""Entry point for ``python -m wardsift`` and for ``spark-submit``."""

from wardsift.cli import main

if __name__ == "__main__":
    main()
