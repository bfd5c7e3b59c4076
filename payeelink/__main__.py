"""Entry point for ``python -m payeelink`` and ``spark-submit``."""

from payeelink.cli import main

if __name__ == "__main__":
    main()
