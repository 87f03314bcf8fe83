"""Entry point for ``python -m bidloom``, or ``spark-submit bidloom/__main__.py`` on a cluster."""

from bidloom.cli import main

if __name__ == "__main__":
    main()
