"""CLI entry point for ``python -m bitacora`` and ``spark-submit``."""

from bitacora.cli import main

if __name__ == "__main__":
    main()
