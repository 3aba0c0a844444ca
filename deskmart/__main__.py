"""Entry point for ``python -m deskmart`` and for ``spark-submit``."""

from deskmart.cli import main

if __name__ == "__main__":
    main()
