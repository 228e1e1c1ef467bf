"""Convert raw documents to training tokens: language filtering, deduplication, decontamination and BPE.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns. Empty input produces empty output,
and extra columns never affect filtering, regardless of their names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import with_token_round_trip
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.language_id import fit_language_model, has_letter, identify_languages
from riskloom.llm.minhash_dedup import drop_near_duplicates
from riskloom.llm.queries import load_default_tokenizer, table, token_digests
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.session import build_session
from riskloom.storage.scratch import clear_scratch, materialize_and_release

# Keep a document if its top language is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from ``lang``.

    Filtering uses the predicted language, not the document's own label. If no documents are
    labelled, any text containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter(F.col("text")))
    return (
        identify_languages(_pack_rows(docs), model)
        .filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        .select("row.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate identical rows.

    Rows with a null id or no words are not clustered.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also appear in a document with a smaller id.

    Documents with all their words removed are dropped, and ``n_chars`` is recomputed for modified
    text. Other documents, including those with null or empty text, are unchanged.
    """
    is_changed = F.col("n_removed") > 0
    deduplicated = remove_repeated_passages(_pack_rows(docs, without_text=True)).filter(
        ~is_changed | F.expr("n_removed < n_words")
    )
    length = F.when(is_changed, F.length("kept_text")).otherwise(F.col("row.n_chars"))
    row = F.col("row").withField("text", F.col("kept_text"))
    row = row.withField("n_chars", length) if "n_chars" in docs.columns else row
    return deduplicated.select(row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with null or empty text are kept."""
    return (
        find_contamination(_pack_rows(docs), table(spark, sf_dir, "benchmark"))
        .filter("not contaminated")
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count and round-trip digests. Null text yields no tokens."""
    return with_token_round_trip(docs, load_default_tokenizer(spark)).select(
        "doc_id", *token_digests(), "token_ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared storage."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line or through spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokens")
    args = parser.parse_args()
    with build_session() as spark:
        try:
            run(spark, args.tables).write.parquet(args.output)
        finally:
            clear_scratch(spark)


def _pack_rows(docs: DataFrame, without_text: bool = False) -> DataFrame:
    """Select the id and text, and nest the input row in a struct so derived columns cannot overwrite it."""
    row = F.struct("*").withField("text", F.lit("")) if without_text else F.struct("*")
    return docs.select("doc_id", "text", row.alias("row"))


if __name__ == "__main__":
    main()
