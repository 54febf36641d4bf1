"""``python -m quarry JOB TABLES_DIR ...``: run one job (see ``quarry.cli``)."""

from quarry.cli import main

main()
