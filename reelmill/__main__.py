"""Entry point for `python -m reelmill` and `spark-submit`."""

from reelmill.cli import main

if __name__ == "__main__":
    main()
