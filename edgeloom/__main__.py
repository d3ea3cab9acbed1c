"""Entry point for ``python -m edgeloom``. See ``edgeloom.cli``."""

from edgeloom.cli import main

if __name__ == "__main__":
    main()
