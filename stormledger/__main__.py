"""Entry point for ``python -m stormledger`` and ``spark-submit``."""

from stormledger.cli import main

if __name__ == "__main__":
    main()
