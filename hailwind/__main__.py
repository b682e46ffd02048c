"""CLI entry point for ``python -m hailwind`` and ``spark-submit hailwind/__main__.py``."""

from hailwind.cli import main

if __name__ == "__main__":
    main()
