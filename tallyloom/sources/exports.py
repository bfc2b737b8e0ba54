"""Idempotent exports: a folder exposes exactly one version, however often a job has run.

Each run stages its output under ``_editions``, which Spark and Hadoop readers skip. The staged files
replace the published ones only after the write succeeds, and previous versions are archived there
in full. Files that were not written by an export are never touched.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrameWriter, SparkSession

from tallyloom.sources.folders import HadoopFolder

_MANIFEST_PATH = "_editions/{:06d}.json"
_SUCCESS_MARKER = "_SUCCESS"


def publish_export(spark: SparkSession, writer: DataFrameWriter, folder: str) -> str:
    """Replace the export in ``folder`` with the output of ``writer`` and return the folder's path.

    ``_SUCCESS`` is absent while the files are swapped. A rerun recovers from an interrupted swap.
    """
    export_dir = HadoopFolder(spark, folder)
    staging_dir = f"_editions/{uuid.uuid4().hex}"
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.save(export_dir.child(staging_dir))
    files = sorted(export_dir.names(staging_dir), key=_SUCCESS_MARKER.__eq__)

    if version := export_dir.count_numbered(_MANIFEST_PATH):
        current_manifest = json.loads(
            export_dir.read_text(_MANIFEST_PATH.format(version))
        )
        for name in filter(export_dir.has, reversed(current_manifest["files"])):
            export_dir.move(name, f"{current_manifest['edition']}/{name}")
    manifest_json = json.dumps({"edition": staging_dir, "files": files})
    export_dir.publish_text(_MANIFEST_PATH.format(version + 1), manifest_json)
    for name in files:
        export_dir.move(f"{staging_dir}/{name}", name)
    return export_dir.path
