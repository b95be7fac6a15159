"""``python -m tributary``: run one job; see ``tributary.cli``."""

from tributary.cli import main

main()
