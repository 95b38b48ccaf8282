"""Entry point for ``python -m varve`` and ``spark-submit``."""

from varve.cli import main

if __name__ == "__main__":
    main()
