"""Entry point for ``python -m newsieve`` and for ``spark-submit``."""

from newsieve.cli import main

if __name__ == "__main__":
    main()
