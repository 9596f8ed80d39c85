"""Run a corpus job from the command line: ``python -m visitlore.llm JOB --data-dir DIR``."""

from visitlore import cli
from visitlore.llm.jobs import JOBS

cli.main(offered={job.__name__: job for job in JOBS})
