"""Entry point for ``python -m homestand`` and for ``spark-submit``."""

from homestand.cli import main

if __name__ == "__main__":
    main()
