"""Entry point for ``python -m siltworks.llm``. Can also be run with ``spark-submit``."""

from siltworks.llm.cli import main

if __name__ == "__main__":
    main()
