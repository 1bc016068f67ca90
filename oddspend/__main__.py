"""CLI entry point for `python -m oddspend` and spark-submit."""

from oddspend.cli import main

if __name__ == "__main__":
    main()
