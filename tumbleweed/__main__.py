"""Command-line entry for the jobs: ``python -m tumbleweed JOB INPUT OUTPUT``.

``INPUT`` is a folder holding the feeds as ``<table>.parquet`` (files or
folders of files); ``OUTPUT`` is where the job writes its results and, for
streaming jobs, its checkpoint, so re-running the same command resumes the
stream where it stopped.  Under ``spark-submit`` the session takes the
cluster's settings; the library's recommended settings fill in the rest.
"""

from __future__ import annotations

import argparse
import sys

from tumbleweed.plans import jobs, streams
from tumbleweed.session import build_session

JOBS = {
    "score-totals": jobs.score_totals_job,
    "score-totals-upsert": jobs.score_totals_upsert,
    "click-feed": jobs.click_feed_job,
    "click-feed-file": jobs.click_feed_delimited,
    "click-counts": jobs.click_counts_job,
    "window-summary": jobs.window_summary_job,
    "edit-totals": jobs.edit_totals_job,
    "live-score-totals": streams.live_score_totals_job,
    "lateness-firings": streams.stream_lateness_firings,
    "text-feed": jobs.text_feed_job,
    "edit-feed-once": jobs.edit_feed_once_job,
    "removal-alarms": jobs.removal_alarms_job,
}
STREAMING = {"click-feed", "click-counts", "window-summary", "edit-totals",
             "live-score-totals", "lateness-firings", "text-feed", "edit-feed-once",
             "removal-alarms"}
FLUSHING = {"click-counts", "window-summary", "lateness-firings"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tumbleweed", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder holding <table>.parquet feeds, or text files for text-feed")
    parser.add_argument("output", help="folder for results (and checkpoints)")
    parser.add_argument("--max-files-per-trigger", type=int, default=None,
                        help="streaming jobs: files per micro-batch")
    parser.add_argument("--no-flush", action="store_true",
                        help="windowed streaming jobs: leave out windows that input still "
                             "to come may change")
    args = parser.parse_args(argv)
    spark = build_session(f"tumbleweed-{args.job}")
    kwargs = {}
    if args.job in STREAMING:
        kwargs["max_files_per_trigger"] = args.max_files_per_trigger
    if args.job in FLUSHING:
        kwargs["flush"] = not args.no_flush
    result = JOBS[args.job](spark, args.input, args.output, **kwargs)
    print(f"{args.job}: {result.count()} rows written under {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
