"""Entry point for ``python -m topicloom`` and for spark-submit."""

from topicloom.cli import main

main()
