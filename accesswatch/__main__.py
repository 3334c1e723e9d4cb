"""Entry point for ``python -m accesswatch`` and ``spark-submit``."""

from accesswatch.cli import main

if __name__ == "__main__":
    main()
