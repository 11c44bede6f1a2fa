"""Entry point for `python -m wiretally` and for `spark-submit`."""

from wiretally.cli import main

if __name__ == "__main__":
    main()
