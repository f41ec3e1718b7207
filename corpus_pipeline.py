"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the
last preserve the input columns, regardless of their names; the last returns the packed chunks with their
token ids. Empty input produces empty output, and null ids sort last.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tillroll import session
from tillroll.llm.chunking import remove_repeated_chunks
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.documents import quoted
from tillroll.llm.packing import assemble_sequences, pack_documents
from tillroll.llm.quality_model import select_documents
from tillroll.llm.queries import (
    CLEAN,
    labelled_quality_model,
    read_table,
    tokenizer_file,
)
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.workspace import materialize, scratch_scope


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than junk or toxic, and drop those with no words.

    The filter depends only on the text, so null ids are allowed and duplicate rows get the same result.
    """
    return select_documents(docs, labelled_quality_model(spark, sf_dir), CLEAN)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    Exact duplicate rows collapse to one row, as do all null and blank texts. A row with a null id is kept
    only if its group has no non-null id.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and update ``n_chars``.

    Documents left blank by the removal are dropped. Null texts stay null, rows that share an id are not
    deduplicated against each other, and null ids sort last.
    """
    other_columns = [name for name in docs.columns if name != "text"]
    deduped = remove_repeated_chunks(
        docs.select("doc_id", "text", struct(*map(quoted, other_columns)).alias("row"))
    )
    is_modified = col("removed_words") > 0
    columns = {name: col("row")[name] for name in other_columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    filtered = deduped.filter(~is_modified | col("text").rlike(r"\S"))
    return filtered.select(*(columns[name].alias(name) for name in docs.columns))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that hold ten consecutive words of a benchmark item, or all of a shorter one.

    Only the text decides, so null texts and null ids are kept and repeated rows share one fate.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into sequences of 2,048 tokens.

    A null text yields only the EOS token, null ids stay null, and duplicate rows are packed separately.
    """
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality_classifier", keep_clean),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder for the padded sequences, as Parquet"
    )
    args = parser.parse_args()
    spark = session.builder("corpus-pipeline").getOrCreate()
    with scratch_scope(spark):
        assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
