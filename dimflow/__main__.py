"""Run a batch job over a folder of raw sources from the command line.

    python -m dimflow <job> <source_dir> [--out PATH] [--format parquet]
                      [--master MASTER]

Without ``--out`` the first rows are shown; with it the whole result is
written to ``PATH``, which must not exist yet (nothing is ever replaced).
"""

from __future__ import annotations

import argparse
import sys

from dimflow.plans import customers, dimensions, patients, sales
from dimflow.session import build_session

JOBS = {
    "sales-report": sales.batch_sales_report,
    "star-fact": sales.build_star_fact,
    "busiest-customer-months": sales.busiest_customer_months,
    "product-sales-totals": sales.product_sales_totals,
    "ship-state-month-totals": sales.ship_state_month_totals,
    "unmatched-order-lines": sales.load_fact_with_quarantine,
    "order-totals": sales.order_totals,
    "calendar": sales.calendar_for_order_lines,
    "customer-key-quarantine": customers.load_customer_dimension_with_quarantine,
    "last-name-groups": customers.last_name_groups,
    "sample-dimension": patients.store_sample_dimension,
    "case-dimension": patients.store_case_dimension,
    "patient-fact": patients.store_patient_fact,
    "order-line-key-repeats": patients.order_line_key_repeats,
    "source-load-audit": dimensions.audit_source_load,
}


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and show or write its result."""
    parser = argparse.ArgumentParser(prog="python -m dimflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir", help="folder holding <source>.parquet datasets")
    parser.add_argument("--out", help="write the whole result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--master", help="Spark master; by default the one spark-submit was given, else local")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    result = JOBS[args.job](spark, args.source_dir)
    if args.out:
        result.write.format(args.format).mode("errorifexists").save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
