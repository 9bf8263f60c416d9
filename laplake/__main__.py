"""Entry point for `python -m laplake` and for spark-submit."""

from laplake.cli import main

if __name__ == "__main__":
    main()
