"""Start one of the three stages: ``spark-submit --py-files rivulet.zip start.py STAGE ...`` or
``python -m rivulet.start STAGE ...``. Each runs until it is stopped, or with ``--once`` until it has
processed what is there.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from rivulet import schemas
from rivulet.operators.text_model import SentimentModel
from rivulet.plans import jobs
from rivulet.sinks.topics import DEFAULT_TRIGGER
from rivulet.sources.files import read_dictionary_lines


def parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--source", required=True, help="dump folder, or the folder of a file-backed topic")
    shared.add_argument("--target", required=True, help="folder of a file-backed topic, or of the store")
    shared.add_argument("--checkpoint", required=True, help="folder for the stage's progress")
    shared.add_argument("--bootstrap-servers", help="Kafka brokers; topics are folders without them")
    shared.add_argument("--raw-topic", default=schemas.RAW_TOPIC)
    shared.add_argument("--processed-topic", default=schemas.PROCESSED_TOPIC)
    shared.add_argument("--max-records", type=int, help="most records of a micro-batch")
    shared.add_argument("--trigger", default=DEFAULT_TRIGGER, help="time between micro-batches")
    shared.add_argument("--once", action="store_true", help="stop when all that is there is processed")
    top = argparse.ArgumentParser(prog="rivulet.start", description=__doc__)
    stages = top.add_subparsers(dest="stage", required=True)
    stages.add_parser("publish", parents=[shared], help="send the lines of dump files to the raw topic")
    enrich = stages.add_parser("enrich", parents=[shared], help="enrich raw tweets into the processed topic")
    enrich.add_argument("--lemmas", required=True, help="lemma dictionary file")
    enrich.add_argument("--lexicon", required=True, help="sentiment lexicon file")
    store = stages.add_parser("store", parents=[shared], help="append geo tweets to the store")
    store.add_argument("--store-format", help="streaming sink to write to instead, such as mongodb; the target is not used then")
    store.add_argument("--store-option", action="append", default=[], metavar="NAME=VALUE", help="option of that sink; may be repeated")
    store.add_argument("--resent-within", help="store a message once that is sent again within this time, such as '1 hour'")
    return top


def start(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """The stage that ``args`` names, running."""
    brokers = {"bootstrap_servers": args.bootstrap_servers, "trigger": args.trigger}
    if args.stage == "publish":
        return jobs.start_publish_job(spark, args.source, args.target, args.checkpoint, topic=args.raw_topic,
                                      max_records_per_batch=args.max_records, **brokers)
    if args.stage == "enrich":
        model = SentimentModel.from_lines(spark, read_dictionary_lines(spark, args.lemmas),
                                          read_dictionary_lines(spark, args.lexicon))
        return jobs.start_enrich_job(spark, args.source, args.target, args.checkpoint, model, raw_topic=args.raw_topic,
                                     processed_topic=args.processed_topic, max_records_per_trigger=args.max_records,
                                     **brokers)
    return jobs.start_store_job(spark, args.source, args.target, args.checkpoint, max_records_per_trigger=args.max_records,
                                processed_topic=args.processed_topic, store_format=args.store_format,
                                store_options=dict(option.split("=", 1) for option in args.store_option),
                                resent_within=args.resent_within, **brokers)


def main(argv: Sequence[str] | None = None) -> None:
    args = parser().parse_args(argv)
    query = start(SparkSession.builder.appName(f"rivulet-{args.stage}").getOrCreate(), args)
    if args.once:
        jobs.run_until_caught_up(query)
    else:
        query.awaitTermination()


if __name__ == "__main__":
    main()
