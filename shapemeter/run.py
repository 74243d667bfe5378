"""Run one shapemeter job over a folder of tables and write its result.

    python -m shapemeter.run JOB DATA_DIR OUTPUT [--format parquet] [--master URL]

JOB is one of the names listed by ``python -m shapemeter.run --list``. The
result is written to OUTPUT (Parquet by default, or any format Spark's
writer knows); an existing OUTPUT is never replaced. Stateful jobs keep their state under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shapemeter.plans import catalog, incremental, lines, quarantine, records, summaries
from shapemeter.session import build_session

logger = logging.getLogger("shapemeter")

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every batch and incremental job of (spark, data_dir), by name."""
    found: dict[str, Job] = {}
    for module in (records, lines, catalog, incremental, quarantine, summaries):
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if (callable(fn) and getattr(fn, "__module__", "") == module.__name__
                    and not name.startswith("_") and _takes_data_dir(fn)):
                found[name] = fn
    return dict(sorted(found.items()))


def _takes_data_dir(fn) -> bool:
    code = getattr(fn, "__code__", None)
    return code is not None and code.co_varnames[:2] == ("spark", "data_dir") \
        and code.co_argcount == 2


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(registry))
        return
    if not (args.job and args.data_dir and args.output) or args.job not in registry:
        parser.error(f"give JOB DATA_DIR OUTPUT; JOB is one of: {', '.join(registry)}")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = build_session(f"shapemeter-{args.job}", master=args.master)
    result = registry[args.job](spark, args.data_dir)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    logger.info("wrote %s to %s", args.job, args.output)


if __name__ == "__main__":
    main()
