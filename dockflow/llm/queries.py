"""Ready-made text jobs, each ``job(spark, folder)`` over the folder's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.chat_format import format_paths, read_loss, read_turns, reply_chains
from dockflow.llm.decontamination import find_leaks
from dockflow.llm.exact_dedup import exact_duplicates
from dockflow.llm.language import identify_languages, learn_languages
from dockflow.llm.line_dedup import drop_boilerplate_lines
from dockflow.llm.mixing import mix_sources
from dockflow.llm.simhash import simhash_groups
from dockflow.llm.substring_dedup import remove_repeated_passages
from dockflow.llm.toxicity import learn_toxicity, score_toxicity
from dockflow.llm.url_filter import SiteRule, judge_urls
from dockflow.llm.whitening import fit_whitener, identity_error, whiten
from dockflow.sources.tables import read_table

SITE_RULES = [
    SiteRule("allow", "com", "/"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
]


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL: site rules first, learned token rules elsewhere."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of each document the training mix reads, and in which slots; sources weighing 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, folder, "documents"))


def strip_site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats across its pages."""
    docs = drop_boilerplate_lines(read_table(spark, folder, "documents"))
    return docs.select("doc_id", "lines_dropped", "text")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A-Z, and which one stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def simhash_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by SimHash of four-word shingles, within four bits."""
    return simhash_groups(read_table(spark, folder, "documents"), shingle=4, distance=4)


def _held_out():
    """A fifth of the documents, by a checksum of the id, that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(~_held_out()))
    given = docs.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "text")
    return identify_languages(given, model).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how similar the passage is."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    scorer = learn_toxicity(docs.where(~_held_out()), read_table(spark, folder, "labels").where(~_held_out()))
    given = docs.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "text")
    return score_toxicity(given, scorer).select("doc_id", "held_out", "score", "predicted", "worst_sentence")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages of 200 bytes that the corpus repeats."""
    cut = remove_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What each formatted conversation holds when read back: its turns, and the text under the loss mask."""
    chats = format_paths(reply_chains(conversations))
    said = F.array_join(F.transform(read_turns("text"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(read_loss("text", "loss"), "")
    return chats.select(
        F.col("tree").alias("conv_id"), F.size(read_turns("text")).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"), F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its 32 strongest components, a row each, with how much they explain."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    whitener = fit_whitener(vectors)
    if whitener is None or not whitener.variances:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    whitened = whiten(vectors, whitener)
    error = identity_error(whitened)
    explained = F.array(*map(F.lit, whitener.explained))
    return (whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(whitener.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
