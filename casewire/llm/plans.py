"""Predefined corpus queries, each a function of `(spark, data_dir)` run over all documents.

Queries write their files to scratch space and never modify the data directory.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, format_string, lit, sha2, size

from casewire.llm.abuse_lexicon import Lexicon, learn_lexicon
from casewire.llm.byte_bpe import ByteBpe, resolve_tokenizer_path
from casewire.llm.corpus import read_documents, read_labels, text_or_empty
from casewire.llm.packing import pack_documents
from casewire.llm.piece_model import PieceModel
from casewire.llm.pii import pseudonymize
from casewire.llm.quality import judge_quality
from casewire.llm.sentence_pieces import encode_pieces
from casewire.llm.sharding import SlotMapStore, build_shard_manifest
from casewire.llm.simhash import find_near_duplicate_groups
from casewire.llm.token_store import write_token_store
from casewire.llm.toxicity import score_toxicity
from casewire.workspace.scratch import new_scratch_folder

SEQUENCE_TOKENS = 1024
N_SHARDS = 24
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.casewire.pseudonym.secret"

_PUBLIC_FALLBACK_KEY = "public key for trial runs"
_log = logging.getLogger(__name__)


def load_training_tokenizer(spark: SparkSession, end_id: int = 2) -> ByteBpe:
    """Load the byte-level tokenizer used for sequences and token files from `$TOKENIZER_DIR`."""
    return ByteBpe(spark, resolve_tokenizer_path("byte_bpe_50k.json"), end_id)


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key set in `PSEUDONYM_KEY_CONF`, or warn and return a public fallback key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        _log.warning(
            "%s is not set, so anybody can undo these pseudonyms", PSEUDONYM_KEY_CONF
        )
    return key or _PUBLIC_FALLBACK_KEY


def is_held_out() -> Column:
    """Flag the 25% of documents whose toxicity labels are held out for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def train_toxicity_lexicon(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> Lexicon:
    """Train a lexicon on the labelled `docs`, excluding the holdout set."""
    return learn_lexicon(docs, read_labels(spark, data_dir).where(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(docs, train_toxicity_lexicon(spark, docs, data_dir))
    held_out = is_held_out().alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted", "n_clauses")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures and verdict, using the cutoffs certified for its language."""
    return judge_quality(read_documents(spark, data_dir), read_labels(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    docs = read_documents(spark, data_dir)
    tokenizer = load_training_tokenizer(spark)
    return pack_documents(docs, tokenizer, SEQUENCE_TOKENS, keep_ids=False)


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and position in it (`slot`), balancing shards by byte size."""
    map_store = SlotMapStore(spark, new_scratch_folder(spark, "slot-maps"))
    return build_shard_manifest(
        read_documents(spark, data_dir), map_store, N_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store and return each document's location and checksum, read back by key."""
    docs = read_documents(spark, data_dir)
    store = write_token_store(
        docs, new_scratch_folder(spark, "tokens"), load_training_tokenizer(spark)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return store.lookup(docs).select("doc_id", "start", "n_tokens", checksum)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel(resolve_tokenizer_path("piece_bpe_32k.model"))
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    docs = read_documents(spark, data_dir).select("doc_id", "text", digest)
    encoded = encode_pieces(docs, model, decoded_as="decoded")
    round_trips = sha2("decoded", 256) == col("text_sha256")
    n_tokens = size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", "ids", n_tokens, round_trips.alias("round_trip"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest `doc_id` in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with pseudonyms and count the replacements."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_key(spark), count_as="n_pseudonyms")
