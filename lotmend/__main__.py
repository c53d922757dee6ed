"""Entry point for ``python -m lotmend`` and ``spark-submit``."""

from lotmend.cli import main

if __name__ == "__main__":
    main()
