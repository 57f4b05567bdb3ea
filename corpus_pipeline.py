"""Convert raw documents into packed training sequences: ``spark-submit corpus_pipeline.py <tables> <output>``."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cardwarden.llm import stages
from cardwarden.llm.corpus import DOCUMENTS
from cardwarden.runtime import build_session, materialize

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("quality_rules", stages.apply_quality_rules),
    ("simhash_near_dedup", stages.remove_near_duplicates),
    ("benchmark_decontamination", stages.remove_benchmark_leaks),
    ("best_fit_packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables",
        help="folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the placed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
