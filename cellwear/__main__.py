"""Entry point for ``python -m cellwear`` and for spark-submit."""

from cellwear.cli import main

if __name__ == "__main__":
    main()
