"""Entry point for ``python -m curbgrid``."""

from curbgrid.cli import main

if __name__ == "__main__":
    main()
