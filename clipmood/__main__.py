"""The entry point for ``python -m clipmood`` and for ``spark-submit``."""

from clipmood.cli import main

if __name__ == "__main__":
    main()
