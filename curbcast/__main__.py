"""Entry point for `python -m curbcast` and `spark-submit curbcast/__main__.py`."""

from curbcast.cli import main

if __name__ == "__main__":
    main()
