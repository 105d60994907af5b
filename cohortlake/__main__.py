"""Entry point for ``python -m cohortlake`` and spark-submit."""

from cohortlake.cli import main

if __name__ == "__main__":
    main()
