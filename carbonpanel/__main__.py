"""CLI entry point for ``python -m carbonpanel`` and ``spark-submit``."""

from carbonpanel.cli import main

if __name__ == "__main__":
    main()
