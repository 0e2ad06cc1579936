"""Entry point for `python -m fedstar`; can also be passed to spark-submit."""

from fedstar.cli import main

if __name__ == "__main__":
    main()
