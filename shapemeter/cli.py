"""Command entry point: the total area of delivered JSON Lines files, written to the job log.

    python -m shapemeter.cli [--master URL] [--kinds TABLE] [--strict] [--fail-fast] PATH [PATH ...]

Every line is read as text and scanned with the declared all-text record
schema; malformed and invalid lines count 0.0 and the job carries on, unless
``--fail-fast`` is given: then a line that cannot be measured stops it.
``--strict`` leaves out lines with zero or negative dimensions, and ``--kinds``
names a Parquet table of shape kinds to use instead of the basic three. The
report line, ``Total area: <total to two decimals>``, goes to the log.
"""

from __future__ import annotations

import argparse
import logging

from shapemeter.operators.catalog import BASIC_KINDS, catalog_from_table
from shapemeter.plans.lines import json_lines_report
from shapemeter.session import build_session

logger = logging.getLogger("shapemeter")


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("paths", nargs="+", help="JSON Lines files, folders or globs")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--kinds", help="Parquet table with kind, fields, area_expr, perimeter_expr")
    parser.add_argument("--strict", action="store_true", help="count fully valid lines only")
    parser.add_argument("--fail-fast", action="store_true", help="stop at a line that cannot be measured")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = build_session("shapemeter-total-area", master=args.master)
    catalog = catalog_from_table(spark.read.parquet(args.kinds)) if args.kinds else BASIC_KINDS
    row = json_lines_report(spark, args.paths, catalog, "fail" if args.fail_fast else "zero",
                            args.strict).first()
    logger.info(row.report)
    return row.report


if __name__ == "__main__":
    main()
