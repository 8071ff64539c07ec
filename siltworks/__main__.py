"""Entry point for ``python -m siltworks``. Can also be run with ``spark-submit``."""

from siltworks.cli import main

if __name__ == "__main__":
    main()
