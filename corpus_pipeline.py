"""Corpus preprocessing pipeline: quality and toxicity filtering, near-deduplication, source mixing and tokenization.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the input table directory. Stage output is
checkpointed to shared storage and read back by the next stage, so executor loss only recomputes a few tasks and an
interrupted run only repeats one stage.

Every stage handles nulls in any column, texts of any length, duplicate rows and empty input. All stages except the
last preserve the input columns and their values, regardless of column names.
"""

import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import mixing, quality, queries, simhash, toxicity
from skyledger.llm.support.columns import pack_rows
from skyledger.runtime.checkpoints import new_folder
from skyledger.runtime.files import Location, literal_path
from skyledger.runtime.session import build_session


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty, too short, too repetitive or match no language profile fitted on `docs`."""
    return quality.filter_by_quality(docs, quality.fit_language_profiles(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic texts using a model trained on the labelled documents in `sf_dir`. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, method=queries.SIMHASH_CONFIG)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Null is its own source; sources with no words are dropped."""
    mixed = mixing.mix_sources(
        pack_rows(docs),
        mixing.word_count("row.text"),
        queries.MIXTURE_CONFIG,
        "row.source",
        "row.doc_id",
    )
    return mixed.select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and decoded text. Null text has no tokens."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("quality_rules", keep_prose),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the tokenized corpus.

    Stage outputs are checkpointed under `work_dir`, which defaults to a new directory in `spark.checkpoint.dir`.
    Reusing a previous run's `work_dir` skips its completed stages, unless input files were added, removed or resized.
    """
    tables = (
        Location(spark, str(sf_dir)) / f"{name}.parquet"
        for name in ("documents", "labels")
    )
    checkpoint_dir = Location(
        spark, work_dir or new_folder(spark, "corpus")
    ) / "+".join(table.state() for table in tables)
    docs = queries.read_texts(spark, sf_dir, "documents")
    for name, stage in STAGES:
        # Each attempt writes to its own directory and is committed only when the marker file points to it.
        commit_marker = checkpoint_dir / name / "finished"
        if not commit_marker.exists():
            attempt_dir = checkpoint_dir / name / uuid.uuid4().hex
            stage(spark, docs, sf_dir).write.parquet(attempt_dir.path)
            commit_marker.publish_text(attempt_dir.name)
        docs = spark.read.parquet(
            literal_path((checkpoint_dir / name / commit_marker.read_text()).path)
        )
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    parser.add_argument(
        "--work-dir",
        help="a shared folder for the stages' results; name it again to resume a run",
    )
    args = parser.parse_args()
    run(build_session(), args.tables, args.work_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
