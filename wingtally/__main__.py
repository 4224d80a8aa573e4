"""Entry point for ``python -m wingtally`` and ``spark-submit``."""

from wingtally.cli import main

if __name__ == "__main__":
    main()
