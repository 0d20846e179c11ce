"""CLI entry point for ``python -m airlag`` and ``spark-submit airlag/__main__.py``."""

from airlag.cli import main

if __name__ == "__main__":
    main()
