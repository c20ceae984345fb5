"""Run one job from the command line.

    python -m tessera <job> <folder> [--show N] [--out PATH]

``job`` is the name of a job function in ``tessera.plans`` or
``tessera.streaming`` (for example ``customer_balance_summary``); ``folder``
holds the Parquet tables.  The result is shown (``--show``) or written as
Parquet (``--out``).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import tessera.plans
import tessera.streaming
from tessera.session import local_session


def jobs() -> dict:
    """Every public function of the job modules whose first two parameters are (spark, folder)."""
    found = {}
    for pkg in (tessera.plans, tessera.streaming):
        for info in pkgutil.iter_modules(pkg.__path__):
            mod = importlib.import_module(f"{pkg.__name__}.{info.name}")
            for name, fn in inspect.getmembers(mod, inspect.isfunction):
                params = list(inspect.signature(fn).parameters)
                if fn.__module__ == mod.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                    found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args()
    available = jobs()
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; known: {', '.join(sorted(available))}")
    spark = local_session()
    df = available[args.job](spark, args.folder)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
