"""CLI entry point. Run ``python -m postingmill`` or pass this file to ``spark-submit``."""

from postingmill.cli import main

if __name__ == "__main__":
    main()
