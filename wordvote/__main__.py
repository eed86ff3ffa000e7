"""Entry point for ``python -m wordvote`` and ``spark-submit``."""

from wordvote.cli import main

if __name__ == "__main__":
    main()
