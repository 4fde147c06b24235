"""CLI entry point for ``python -m sheetmill`` and ``spark-submit sheetmill/__main__.py``."""

from sheetmill.cli import main

if __name__ == "__main__":
    main()
