"""``python -m tourlake JOB TABLES_DIR``: see ``tourlake.cli``."""

from tourlake.cli import main

main()
