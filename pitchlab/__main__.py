"""Entry point for ``python -m pitchlab`` and ``spark-submit``."""

from pitchlab.cli import main

if __name__ == "__main__":
    main()
