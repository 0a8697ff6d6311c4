"""Run one stream job until stopped.

    python -m shoplytics.streaming blacklist --kafka broker:9092 --topic ads_log \
        --work /shared/shoplytics/blacklist --trigger "5 seconds"

``--files DIR`` reads topic records landing as Parquet files instead of
Kafka; ``action_ingest`` reads files of the action log there.  Stores live in ``--work``/store and the checkpoint in
``--work``/checkpoint, so rerunning the same command resumes the job.
"""

from __future__ import annotations

import argparse

from shoplytics.session import build_session
from shoplytics.streaming import jobs
from shoplytics.streaming.action_log import IngestStores, read_action_files, start_action_ingest
from shoplytics.streaming.sources import read_ad_record_files, read_ad_topic

JOBS = ["action_ingest", "decode", "click_counts", "user_counts", "top_ads", "trend", "blacklist", "stored_blacklist"]


def start(job: str, records, spark, work: str, args) -> list:
    store, cp = f"{work}/store", f"{work}/checkpoint"
    trigger = {"availableNow": True} if args.once else {"processingTime": args.trigger}
    every = args.compact_every
    if job == "action_ingest":
        return [start_action_ingest(records, IngestStores.at(spark, store), cp, trigger)]
    if job == "decode":
        return [jobs.start_decode(records, jobs.DecodeStores.at(spark, store), cp, trigger)]
    if job == "click_counts":
        return [jobs.start_click_counts(records, jobs.click_count_store(spark, store), cp, trigger,
                                        every)]
    if job == "user_counts":
        return [jobs.start_user_daily_counts(records, jobs.user_count_store(spark, store), cp,
                                             trigger, every)]
    if job == "top_ads":
        return [jobs.start_top_ads(records, jobs.TopAdsStores.at(spark, store), cp, args.k,
                                   trigger, every)]
    if job == "trend":
        return [jobs.start_click_trend(records, jobs.trend_store(spark, store), cp, trigger=trigger,
                                       show=args.show, compact_every=every)]
    if job == "blacklist":
        return jobs.start_blacklist_gate(records, jobs.GateStores.at(spark, store), cp,
                                         args.threshold, trigger, every)
    return [jobs.start_stored_blacklist_gate(records, jobs.StoredGateStores.at(spark, store), cp,
                                             args.threshold, trigger, every)]


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shoplytics.streaming")
    parser.add_argument("job", choices=JOBS)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="Kafka bootstrap servers")
    source.add_argument("--files", help="folder where topic records land as Parquet")
    parser.add_argument("--topic", default="ads_log")
    parser.add_argument("--starting-offsets", default="latest")
    parser.add_argument("--work", required=True, help="shared folder for stores and checkpoint")
    parser.add_argument("--trigger", default="5 seconds")
    parser.add_argument("--once", action="store_true", help="process what is available, then stop")
    parser.add_argument("--threshold", type=int, default=100)
    parser.add_argument("--k", type=int, default=3)
    parser.add_argument("--compact-every", type=int, default=100)
    parser.add_argument("--show", action="store_true", help="print each refreshed trend")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    if args.job == "action_ingest" and args.kafka:
        parser.error("action_ingest reads --files")

    spark = build_session(app_name=f"shoplytics-{args.job}", master=args.master)
    if args.job == "action_ingest":
        records = read_action_files(spark, args.files)
    elif args.kafka:
        records = read_ad_topic(spark, args.kafka, args.topic, args.starting_offsets)
    else:
        records = read_ad_record_files(spark, args.files, None)
    queries = start(args.job, records, spark, args.work, args)
    if args.once:
        jobs.run_until_idle(queries)
    else:
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
