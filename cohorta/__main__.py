"""CLI entry point for ``python -m cohorta`` and ``spark-submit cohorta/__main__.py``."""

from cohorta.cli import main

if __name__ == "__main__":
    main()
