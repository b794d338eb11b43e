"""Run with ``python -m railboard``, or pass this file to ``spark-submit``."""

from railboard.cli import main

if __name__ == "__main__":
    main()
