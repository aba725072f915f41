"""CLI entry point for ``python -m faultlens`` and ``spark-submit faultlens/__main__.py``."""

from faultlens.cli import main

if __name__ == "__main__":
    main()
