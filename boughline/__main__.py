"""Entry point for ``python -m boughline`` and for ``spark-submit``."""

from boughline.cli import main

if __name__ == "__main__":
    main()
