"""Command line: run one job with spark-submit or ``python -m wifisets``.

Examples::

    spark-submit --py-files wifisets.zip -m wifisets client-sets \\
        --source s3://bucket/audit/ --target s3://bucket/client_sets/ \\
        --ap 00:21:26:00:10:A3 --ap 00:21:26:00:14:C3 --shape flat

    python -m wifisets ingest-raw --source raw/ --target typed/ --rejects quarantine/
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wifisets.plans import clients, collections, ingest
from wifisets.sources.audit import AUDIT_SCHEMA, RAW_SCHEMA, read_audit, read_collection
from wifisets.sources.raw import read_json_lines


def _lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.format == "json":
        return read_json_lines(spark, args.source)
    return read_collection(spark, args.source, RAW_SCHEMA)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wifisets", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("client-sets", help="client sets of listed APs (flat/lower keyed, wrapped appended)")
    p.add_argument("--source", required=True)
    p.add_argument("--target", required=True)
    p.add_argument("--ap", action="append", default=None, help="AP MAC to select (repeatable)")
    p.add_argument("--shape", choices=clients.SHAPES, default="flat")
    p.add_argument("--format", default="parquet", help="source format (parquet, json, ...)")
    p.add_argument("--target-format", default="parquet")
    p.add_argument("--report", action="store_true", help="wrapped job with match count and sample")

    for name, help_text in (("all-aps", "client set of every AP, keyed write"),
                            ("resume", "write only APs missing from the target"),
                            ("upsert", "merge current sets into a target with versions")):
        q = sub.add_parser(name, help=help_text)
        q.add_argument("--source", required=True)
        q.add_argument("--target", required=True)
        if name == "all-aps":
            q.add_argument("--versioned", action="store_true", help="write a target with versions that upsert can maintain")

    r = sub.add_parser("from-raw", help="client sets of listed APs from exported JSON lines")
    r.add_argument("--source", required=True)
    r.add_argument("--target", required=True)
    r.add_argument("--ap", action="append", default=None)

    i = sub.add_parser("ingest-raw", help="exported JSON lines -> typed table + quarantine")
    i.add_argument("--source", required=True)
    i.add_argument("--target", required=True)
    i.add_argument("--rejects", required=True)

    a = sub.add_parser("archive", help="de-duplicated audit log, one folder per event day")
    a.add_argument("--source", required=True)
    a.add_argument("--target", required=True)

    e = sub.add_parser("export-json", help="every AP's flat document as JSON lines")
    e.add_argument("--source", required=True)
    e.add_argument("--target", required=True)

    for q in (r, i):
        q.add_argument("--format", choices=("parquet", "json"), default="parquet",
                       help="parquet: a table of lines (line_id, batch, doc); json: JSON-lines files")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"wifisets-{args.job}").getOrCreate()
    aps = getattr(args, "ap", None) or list(clients.REFERENCE_APS)

    if args.job == "client-sets":
        if args.report:
            report = clients.run_client_sets_report(spark, args.source, args.target, aps,
                                                    args.format, args.target_format)
            report.show(truncate=False)
        else:
            clients.run_client_sets_job(spark, args.source, args.target, aps, args.shape,
                                        args.format, args.target_format)
    elif args.job == "all-aps":
        audit = read_audit(spark, args.source)
        if args.versioned:
            collections.upsert_client_sets(audit, collections.client_set_collection(args.target))
        else:
            collections.write_all_ap_docs(audit, args.target)
    elif args.job == "resume":
        collections.resume_client_sets(read_audit(spark, args.source), args.target, spark)
    elif args.job == "upsert":
        collections.upsert_client_sets(read_audit(spark, args.source),
                                       collections.client_set_collection(args.target))
    elif args.job == "from-raw":
        from wifisets.operators.grouping import distinct_sets
        from wifisets.operators.shapes import flat_docs
        from wifisets.sources.collections import write_keyed
        pairs = collections.raw_client_pairs(_lines(spark, args), aps)
        write_keyed(flat_docs(distinct_sets(pairs)), args.target, keys=collections.ap_keys(pairs))
    elif args.job == "ingest-raw":
        ingest.ingest_raw(_lines(spark, args), args.target, args.rejects)
    elif args.job == "archive":
        ingest.archive_by_day(read_collection(spark, args.source, AUDIT_SCHEMA), args.target)
    elif args.job == "export-json":
        collections.export_json(collections.all_ap_docs(read_audit(spark, args.source)), args.target)


if __name__ == "__main__":
    main()
