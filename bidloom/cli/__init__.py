"""The command line. Run ``python -m bidloom --help`` for the list of jobs."""

import logging
from collections.abc import Sequence

from bidloom.cli import batch, streams
from bidloom.cli.arguments import build_parser
from bidloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    arguments = vars(build_parser(batch.JOBS | streams.JOBS).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("bidloom").setLevel(logging.INFO)
    job = arguments.pop("job")
    settings = dict(arguments.pop("conf"))
    job(build_session(f"bidloom {arguments.pop('job_name')}", settings), **arguments)
