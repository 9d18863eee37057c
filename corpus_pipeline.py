"""Pipeline that turns raw documents into a filtered, deduplicated, mixed and tokenized training corpus.

Every stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``. The two quality filters are trained
on the labelled documents in the data directory ``sf_dir``. All stages except the last preserve the input
schema, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyline.llm import bpe, jobs
from tallyline.llm.columns import filter_documents
from tallyline.llm.mixing import assign_cyclic_weights, mix_documents
from tallyline.llm.ordinal_quality import grade_documents
from tallyline.llm.quality_rules import apply_quality_rules
from tallyline.llm.simhash import drop_near_duplicates
from tallyline.sources.scratch import materialize
from tallyline.sources.snapshots import Change, SnapshotStore


def keep_well_graded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as more likely junk or toxic than clean. Null text is scored as empty."""
    model = jobs.train_corpus_quality_model(spark, sf_dir)
    return filter_documents(
        docs, lambda texts: grade_documents(texts, model, jobs.CLEAN_GRADE)
    )


def keep_rule_abiding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a fixed or learned quality rule, including null, empty and very short texts."""
    rules = jobs.quality_rules(spark, sf_dir)
    return filter_documents(docs, lambda texts: apply_quality_rules(texts, rules))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical rows and exact or near-duplicate texts, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source (null ordered last) to its target share of words. Upsampled rows keep their id."""
    return mix_documents(docs, assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``decoded``. Null text produces no tokens."""
    return bpe.encode(
        docs, jobs.tokenizer_path(jobs.WORD_TOKENIZER), decoded=True
    ).drop("text")


STAGES = [
    ("quality_classifier", keep_well_graded),
    ("quality_rules", keep_rule_abiding),
    ("simhash_near_dedup", keep_one_per_group),
    ("mix_sources", mix_sources),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage.

    If ``output_dir`` is set, results are checkpointed there by stage name, and an interrupted run
    resumes after the last completed stage.
    """
    docs = jobs.read_corpus_table(spark, sf_dir)
    store = output_dir and SnapshotStore(spark, output_dir)
    for name, stage in STAGES:
        if store and not store.holds(name):
            store.commit(Change(replace={name: stage(spark, docs, sf_dir)}))
        docs = store.read(name) if store else materialize(stage(spark, docs, sf_dir))
    return docs
