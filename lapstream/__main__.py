"""Command line: ``python -m lapstream refresh --lake PATH (--kafka SERVERS | --topic-log PATH)``.

Drains the topics into the lakehouse's bronze tables, rebuilds silver, quarantine, the quality
report and the marts, optionally exports silver, and prints the silver funnel. Run it with
``spark-submit`` (or plain ``python`` for a local session); ``spark.checkpoint.dir`` should name
a folder every executor can reach.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from lapstream.plans.export import Warehouse
from lapstream.plans.refresh import refresh
from lapstream.session import with_recommended_conf
from lapstream.sources.tables import Lakehouse
from lapstream.sources.topics import FileTopicLog, KafkaTopics


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lapstream")
    commands = parser.add_subparsers(dest="command", required=True)
    run = commands.add_parser("refresh", help="drain topics and rebuild every table")
    run.add_argument("--lake", required=True, help="root folder of the lakehouse tables")
    run.add_argument("--prefix", default="lake", help="catalog namespace prefix")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="Kafka bootstrap servers")
    source.add_argument("--topic-log", help="folder or file of a file-backed topic log")
    run.add_argument("--warehouse-format", help="Spark data source of the warehouse, e.g. jdbc")
    run.add_argument("--warehouse-root", help="root folder for file-based warehouse formats")
    run.add_argument(
        "--warehouse-option", action="append", default=[], metavar="KEY=VALUE",
        help="warehouse connection option (repeatable)",
    )
    run.add_argument(
        "--parallel-jobs", type=int, default=4, help="table jobs in flight at once (default 4)"
    )
    args = parser.parse_args(argv)

    spark = with_recommended_conf(SparkSession.builder.appName("lapstream-refresh")).getOrCreate()
    lake = Lakehouse(spark, args.lake, prefix=args.prefix)
    topics = KafkaTopics(spark, args.kafka) if args.kafka else FileTopicLog(spark, args.topic_log)
    warehouse = None
    if args.warehouse_format:
        options = dict(item.split("=", 1) for item in args.warehouse_option)
        warehouse = Warehouse(args.warehouse_format, root=args.warehouse_root, options=options)
    funnel = refresh(spark, lake, topics, warehouse, max_workers=args.parallel_jobs)
    funnel.orderBy("entity").show(truncate=False)


if __name__ == "__main__":
    main()
