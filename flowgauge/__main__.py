"""Entry point for ``python -m flowgauge`` and ``spark-submit``."""

from flowgauge.cli import main

if __name__ == "__main__":
    main()
