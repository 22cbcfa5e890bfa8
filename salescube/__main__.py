"""Entry point for ``python -m salescube`` and ``spark-submit``."""

from salescube.cli import main

if __name__ == "__main__":
    main()
