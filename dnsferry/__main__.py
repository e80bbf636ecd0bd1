"""Run as `python -m dnsferry`, or pass this file to spark-submit."""

import sys

from dnsferry.cli import main

sys.exit(main())
