"""Run a corpus job from the command line: ``python -m terrapanel.llm JOB --input DIR [--output DIR]``."""

import sys

from terrapanel.cli import discover_jobs, main
from terrapanel.llm import queries

sys.exit(main(offered=discover_jobs(queries)))
