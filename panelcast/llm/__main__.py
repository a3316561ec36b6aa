"""Entry point for the corpus CLI, also usable with ``spark-submit``."""

from panelcast.llm.cli import main

if __name__ == "__main__":
    main()
