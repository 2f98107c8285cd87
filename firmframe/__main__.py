"""CLI entry point for ``python -m firmframe`` and spark-submit."""

from firmframe.cli import main

if __name__ == "__main__":
    main()
