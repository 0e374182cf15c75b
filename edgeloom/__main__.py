"""Entry point for ``python -m edgeloom`` and ``spark-submit``."""

from edgeloom.cli import main

if __name__ == "__main__":
    main()
