"""Command line: ``python -m pricelens JOB TABLES_DIR [OUTPUT_DIR]``.

Runs one named job over the Parquet tables in TABLES_DIR and writes the
result as Parquet to OUTPUT_DIR, or shows the first rows when none is given.
``python -m pricelens list`` prints the job names.
"""

from __future__ import annotations

import sys

from pricelens.plans.registry import jobs
from pricelens.session import build_session


def main(argv: list[str]) -> int:
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "list":
        print("\n".join(sorted(jobs())))
        return 0
    name, tables = argv[0], argv[1]
    spark = build_session(master=None)
    df = jobs()[name](spark, tables)
    if len(argv) > 2:
        df.write.mode("overwrite").parquet(argv[2])
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))
