"""Entry point for ``python -m cohortlake.llm`` and spark-submit."""

from cohortlake.llm.cli import main

if __name__ == "__main__":
    main()
