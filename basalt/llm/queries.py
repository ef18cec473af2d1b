"""The corpus operators applied to the tables of a data folder.

Every function takes the session and a folder of ``<table>.parquet``, runs one
operator over the whole table, and returns one row per document, page or query
vector, with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from basalt.llm.collocations import collocations
from basalt.llm.decontamination import find_contamination
from basalt.llm.lexical_search import search
from basalt.llm.mixing import schedule
from basalt.llm.near_duplicates import near_duplicates
from basalt.llm.packing import pack, token_pieces
from basalt.llm.personal_data import find_personal_data
from basalt.llm.pieces import count_pieces, read_vocabulary
from basalt.llm.repeats import remove_repeats
from basalt.llm.toxicity import fit_toxicity, score_toxicity
from basalt.llm.training_order import write_shards
from basalt.llm.url_filter import judge_urls
from basalt.llm.vector_graph import nearest_by_inner_product
from basalt.session import new_work_dir
from basalt.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file of the byte-level vocabulary in ``folder``, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def held_out(doc_id: Column | str) -> Column:
    """A fifth of all documents, by their id, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_by_inner_product(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document."""
    return count_pieces(spark, read_table(spark, folder, "documents"), read_vocabulary(vocabulary_path()))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document left after removing passages that occur earlier."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(spark, read_table(spark, folder, "pages"), URL_RULES)


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Token shards of all documents in training order, one row for each file."""
    return write_shards(spark, read_table(spark, folder, "documents"), read_vocabulary(vocabulary_path()),
                        new_work_dir(spark, "training-shards"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that belong to passages of benchmark items."""
    return find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one to keep of each."""
    return near_duplicates(read_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scores = score_toxicity(documents, fit_toxicity(documents, labels.where(~held_out("doc_id"))))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document."""
    return find_personal_data(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document."""
    return schedule(read_table(spark, folder, "documents")).drop("finishes")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return pack(token_pieces(spark, read_table(spark, folder, "documents"), tokenizer))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
