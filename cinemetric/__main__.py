"""Command line: run the batch jobs, the streaming jobs and the feeds.

    python -m cinemetric batch dist_by_genre <tables_dir> <out_root>
    python -m cinemetric batch avg_rate_by_genre <tables_dir> <out_root> [--min-count 5]
    python -m cinemetric batch avg_rate_by_company <tables_dir> <out_root>
    python -m cinemetric batch keyword_count <tables_dir> <out_root> [--strict]
    python -m cinemetric files <movie_csv_dir> <keyword_csv_dir> <out_root>
    python -m cinemetric trends GENRES|KEYWORDS <source> <store> <checkpoint>
        [--format kafka|parquet] [--trigger "8 seconds"|availableNow]
    python -m cinemetric predict <source> <tables_dir> <sink> <checkpoint> [--format ...]
        [--model <saved fitted model>]
        [--refit]   fit the model anew on each batch; --model is then a saved definition
    python -m cinemetric feed MOVIE|GENRES|KEYWORDS|REVIEW <tables_dir> <target> --draws N

``tables_dir`` holds the landed tables (``movie_lines.parquet`` and friends).
Streams read Kafka when ``--format kafka`` (``source`` = bootstrap servers)
and a folder of landed records otherwise; ``--option name=value``, given as often
as needed, sets an option of the source (group id, offsets, security, rate limit), and
``--preview`` prints the first rows of each batch.
"""

from __future__ import annotations

import argparse

from cinemetric.session import build_session

BATCH_JOBS = ("dist_by_genre", "avg_rate_by_genre", "avg_rate_by_company", "keyword_count")
FEEDS = ("MOVIE", "GENRES", "KEYWORDS", "REVIEW")


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cinemetric")
    p.add_argument("--master", default=None)
    sub = p.add_subparsers(dest="command", required=True)

    b = sub.add_parser("batch")
    b.add_argument("job", choices=BATCH_JOBS)
    b.add_argument("tables_dir")
    b.add_argument("out_root")
    b.add_argument("--min-count", type=int, default=5)
    b.add_argument("--strict", action="store_true")

    c = sub.add_parser("files")
    c.add_argument("movie_files")
    c.add_argument("keyword_files")
    c.add_argument("out_root")
    c.add_argument("--min-count", type=int, default=5)
    c.add_argument("--strict", action="store_true")

    t = sub.add_parser("trends")
    t.add_argument("topic", choices=("GENRES", "KEYWORDS"))
    t.add_argument("source")
    t.add_argument("store")
    t.add_argument("checkpoint")
    t.add_argument("--format", default="parquet")
    t.add_argument("--trigger", default="8 seconds")

    r = sub.add_parser("predict")
    r.add_argument("source")
    r.add_argument("tables_dir")
    r.add_argument("sink")
    r.add_argument("checkpoint")
    r.add_argument("--format", default="parquet")
    r.add_argument("--trigger", default="8 seconds")
    r.add_argument("--model")
    r.add_argument("--refit", action="store_true")
    for stream in (t, r):
        stream.add_argument("--preview", action="store_true")
        stream.add_argument("--option", action="append", default=[], metavar="NAME=VALUE")

    f = sub.add_parser("feed")
    f.add_argument("topic", choices=FEEDS)
    f.add_argument("tables_dir")
    f.add_argument("target")
    f.add_argument("--draws", type=int, required=True)
    f.add_argument("--seed", type=int, default=42)
    f.add_argument("--format", default="text")
    return p


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master)
    if args.command == "batch":
        from cinemetric.plans import catalogue as cat
        from cinemetric.plans import keywords as kw
        if args.job == "dist_by_genre":
            cat.genre_distribution_job(spark, args.tables_dir, out_root=args.out_root)
        elif args.job == "avg_rate_by_genre":
            cat.avg_rating_by_genre_job(spark, args.tables_dir, out_root=args.out_root,
                                        min_count=args.min_count)
        elif args.job == "avg_rate_by_company":
            cat.avg_rating_by_company_job(spark, args.tables_dir, out_root=args.out_root,
                                          min_count=args.min_count)
        else:
            kw.keyword_count_job(spark, args.tables_dir, out_root=args.out_root,
                                 strict=args.strict)
    elif args.command == "files":
        from cinemetric.plans.files import run_from_files
        run_from_files(spark, args.movie_files, args.keyword_files, args.out_root,
                       min_count=args.min_count, strict=args.strict)
    elif args.command == "trends":
        from cinemetric.streaming import jobs
        q = jobs.start_trending(spark, args.source, args.topic, args.store, args.checkpoint,
                                trigger=args.trigger, fmt=args.format, preview=args.preview,
                                options=dict(o.split("=", 1) for o in args.option))
        q.awaitTermination()
    elif args.command == "predict":
        from pyspark.ml import Pipeline, PipelineModel

        from cinemetric.operators.revenue import as_definition
        from cinemetric.plans.revenue import house_model
        from cinemetric.streaming import jobs
        if args.refit:
            start = jobs.start_refit_each_batch
            model = Pipeline.load(args.model) if args.model else as_definition(house_model(spark, args.tables_dir))
        else:
            start = jobs.start_revenue_prediction
            model = PipelineModel.load(args.model) if args.model else house_model(spark, args.tables_dir)
        q = start(spark, args.source, jobs.genre_lookup(spark, args.tables_dir), model, args.sink, args.checkpoint,
                  trigger=args.trigger, fmt=args.format, preview=args.preview,
                  options=dict(o.split("=", 1) for o in args.option))
        q.awaitTermination()
    else:
        from cinemetric.operators import feeds
        from cinemetric.operators.listing import latest_keyword_lists
        from cinemetric.plans.listing import publish_messages
        from cinemetric.session import table
        from cinemetric.sources.catalogue import keyword_lists
        drawn = feeds.sample_movies(spark, table(spark, args.tables_dir, "discover_movies"),
                                    args.draws, args.seed)
        if args.topic == "MOVIE":
            msgs = feeds.movie_feed(drawn)
        elif args.topic == "GENRES":
            msgs = feeds.genre_feed(drawn, table(spark, args.tables_dir, "genre_names"))
        elif args.topic == "KEYWORDS":
            msgs = feeds.keyword_feed(drawn, latest_keyword_lists(
                keyword_lists(table(spark, args.tables_dir, "keyword_lines"))))
        else:
            msgs = feeds.review_feed(drawn, table(spark, args.tables_dir, "movie_reviews"),
                                     args.seed)
        publish_messages(msgs, args.topic, args.target, fmt=args.format)


if __name__ == "__main__":
    main()
