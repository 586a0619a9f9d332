"""CLI entry point. Run ``python -m hearthline``, or pass this file to ``spark-submit``."""

from hearthline.cli import main

if __name__ == "__main__":
    main()
