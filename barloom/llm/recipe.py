"""Corpus table readers and production settings shared by the queries and the pipeline."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm.frames import broadcast_if_small
from barloom.llm.packing import pack_pieces
from barloom.llm.quality import QualityModel
from barloom.llm.tokens import tokenize_and_split
from barloom.llm.urls import ALLOW, BLOCK

MIX_WEIGHTS = (5, 2, 1)
SHARDS = 8
QUANTIZATION_SCALE = 256
QUERY_EVERY = 50
NEIGHBOURS = 5
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

PSEUDONYM_KEY_SETTING = "spark.barloom.pseudonym.secret"
_INSECURE_DEFAULT_KEY = "for trials only"

log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read 'documents', 'labels', 'embeddings' or 'pages' from any Hadoop file system."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on documents labelled as high quality and not flagged as toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    trusted = labels.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1))
    docs = read_corpus_table(spark, data_dir, "documents")
    return QualityModel.fit(
        docs.join(broadcast_if_small(trusted.select("doc_id")), "doc_id", "semi")
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a CRC32 checksum."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_and_split(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_url_rules(spark: SparkSession) -> DataFrame:
    """Return ``URL_RULES`` as a DataFrame."""
    rules = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    return spark.tvf.inline(rules).toDF("verdict", "host", "path")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or warn and fall back to an insecure default."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if key is None:
        log.warning(
            "%s is not set, so anyone can undo the pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return _INSECURE_DEFAULT_KEY if key is None else key
