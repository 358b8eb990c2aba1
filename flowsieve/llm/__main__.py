"""Run one corpus job, and publish its result as results/<job>."""

import argparse
import inspect
from collections.abc import Sequence

from flowsieve.cli import get_module_jobs, build_session_parser, start_session
from flowsieve.llm import jobs
from flowsieve.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="flowsieve.llm", description=__doc__, parents=[build_session_parser()]
    )
    parser.add_argument("job", choices=get_module_jobs(jobs))
    parser.add_argument("--out-dir", required=True, help="where to publish")
    args = parser.parse_args(argv)

    spark = start_session(args)
    job = getattr(jobs, args.job)
    job_kwargs = (
        {"out_dir": args.out_dir}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    result_df = job(spark, args.data_dir, **job_kwargs)
    Store(spark, args.out_dir).write_table(f"results/{args.job}", result_df).show()


if __name__ == "__main__":
    main()
