"""Jobs over whole stored tables, one per operator; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.archives import capture_histories, write_archives
from tillroll.llm.chat import format_conversations
from tillroll.llm.common import read_table
from tillroll.llm.html_text import extract_text
from tillroll.llm.negatives import mine_hard_negatives
from tillroll.llm.packing import pack_documents
from tillroll.llm.periods import collapse_runs
from tillroll.llm.pieces import encode_documents
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.substrings import remove_repeats
from tillroll.llm.toxicity import THRESHOLD, fit_grammar, score_toxicity
from tillroll.llm.urls import filter_urls
from tillroll.llm.vectors import exact_top_k, permutation_search
from tillroll.storage import new_folder

#: White space between words: blank, tab, line breaks, vertical tab and form feed.
_GAPS = r"[\x20\x09-\x0D]+"

#: Site rules: host with its subdomains, beginning of the path, and whether such URLs are allowed.
SITE_RULES = [
    ("net", "/", False),
    ("example.net", "/en/", True),
    ("example.com", "/de/", False),
    ("org", "/fr/", True),
]
#: Words in the URLs of pages that sell, bet, advertise or track.
JUNK_WORDS = ["adult", "ads", "bets", "casino", "cheap", "click", "loan", "pills", "poker", "porn", "spam", "track", "viagra", "xxx"]


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word SimHash fingerprints differ in at most 2 bits, directly or by way of others."""
    return near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words repeat 13-word passages of earlier documents, and a digest of the words kept."""
    kept = remove_repeats(read_table(spark, folder, "documents"), min_words=13)
    words = F.trim(F.regexp_replace("text", _GAPS, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in as few sequences of 1,024 tokens as best-two-fit finds."""
    return pack_documents(read_table(spark, folder, "documents"), capacity=1024, end_id=2)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score per document; a quarter of the documents, held out by a checksum, lends no labels to the fit."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, folder, "labels").where(~held_out)
    scored = score_toxicity(documents, fit_grammar(documents, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length."""
    texts = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner product of components in steps of 1/64."""
    found = exact_top_k(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0", k=20, scale=64)
    return found.withColumn("score", F.col("score").cast("long"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed: by the longest fitting site rule, else by its likeness to junk URLs."""
    return filter_urls(read_table(spark, folder, "pages").select("page_id", "url"), SITE_RULES, JUNK_WORDS)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, about the 20 nearest others by inner product, from the permutation index."""
    return permutation_search(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0", k=20)


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with its roles repaired at the least cost, rendered turn by turn."""
    return format_conversations(read_table(spark, folder, "conversations"))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded into SentencePiece ids and decoded again."""
    return encode_documents(read_table(spark, folder, "documents"))


def periodic_run_digests(documents: DataFrame) -> DataFrame:
    """Per document, its runs of words that repeat at least four times: how many, the longest, and digests of all runs and the words kept."""
    found = collapse_runs(documents, min_exponent=4, min_words=6)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.trim(F.regexp_replace("text", _GAPS, " ")), 256).alias("collapsed_sha256"),
    )


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, equal payloads only once, and read back from their merged index."""
    archives = new_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages").select("page_id", "url", "html"), archives)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "archive", "offset"]
    return capture_histories(spark, archives).select(columns)


def hard_negatives(vectors: DataFrame) -> DataFrame:
    """For every hundredth vector and each of its 5 best positives, the 5 hardest negatives that score at least 80% as much."""
    return mine_hard_negatives(vectors, "vec_id % 100 = 0", positives=5, negatives=5, least_percent=80, scale=256)
