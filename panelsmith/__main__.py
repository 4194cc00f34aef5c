"""Entry point for ``python -m panelsmith`` and ``spark-submit panelsmith/__main__.py``."""

from panelsmith.cli import main

if __name__ == "__main__":
    main()
