"""Entry point for ``python -m changewatch`` and ``spark-submit``."""

from changewatch.cli import main

if __name__ == "__main__":
    main()
