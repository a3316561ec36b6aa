"""Corpus operators on the command line. Each reads a Parquet table and writes to a new path."""

import argparse
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import (
    decontamination,
    exact_dedup,
    jaccard_join,
    licenses,
    packing,
    pseudonyms,
    token_store,
    toxicity,
    warc,
)
from panelcast.llm.html import extraction, training
from panelcast.llm.html.model import NodeClassifier
from panelcast.llm.minhash import Similarity
from panelcast.llm.tokens import Encoder
from panelcast.session import build_session


def archive(pages: DataFrame, given: argparse.Namespace) -> None:
    """Write pages as WARC files."""
    warc.write_archives(pages, given.output, date=given.date)


def extract(pages: DataFrame, given: argparse.Namespace) -> None:
    """Turn pages into documents that hold their main text."""
    classifier = (
        NodeClassifier.load(pages.sparkSession, given.model) if given.model else None
    )
    texts = extraction.extract_text(pages, classifier)
    texts.withColumnRenamed("page_id", "doc_id").write.parquet(given.output)


def train_extractor(pages: DataFrame, given: argparse.Namespace) -> None:
    """Train the extraction on pages that mark their main text with data-main."""
    training.train(pages).save(pages.sparkSession, given.output)


def train_toxicity(documents: DataFrame, given: argparse.Namespace) -> None:
    """Train the toxicity classifier on a table of doc_id and toxic."""
    spark = documents.sparkSession
    toxicity.train(documents, spark.read.parquet(given.labels)).save(
        spark, given.output
    )


def drop_toxic(documents: DataFrame, given: argparse.Namespace) -> None:
    """Keep the documents that a saved classifier does not call toxic."""
    model = toxicity.ToxicityModel.load(documents.sparkSession, given.model)
    toxicity.drop_toxic(documents, model).write.parquet(given.output)


def drop_copies(documents: DataFrame, given: argparse.Namespace) -> None:
    """Keep one of the documents that differ in white space at most."""
    exact_dedup.drop_exact_duplicates(documents).write.parquet(given.output)


def drop_near_copies(documents: DataFrame, given: argparse.Namespace) -> None:
    """Keep one document of each class of similar ones."""
    similarity = Similarity(threshold=given.threshold)
    jaccard_join.drop_near_duplicates(documents, similarity).write.parquet(given.output)


def drop_contaminated(documents: DataFrame, given: argparse.Namespace) -> None:
    """Keep the documents that quote no benchmark item."""
    benchmark = documents.sparkSession.read.parquet(given.benchmark)
    clean = decontamination.drop_contaminated(documents, benchmark, given.fields)
    clean.write.parquet(given.output)


def pseudonymize(documents: DataFrame, given: argparse.Namespace) -> None:
    """Replace private values by pseudonyms, keyed with the content of a file."""
    secret = Path(given.secret_file).read_bytes()
    pseudonyms.pseudonymize(documents, secret).write.parquet(given.output)


def scan_licenses(documents: DataFrame, given: argparse.Namespace) -> None:
    """List the licence names and notices in each document."""
    licenses.scan_licenses(documents).write.parquet(given.output)


def tokenize(documents: DataFrame, given: argparse.Namespace) -> None:
    """Write documents as bit-packed token ids."""
    token_store.write_tokens(
        documents, given.output, Encoder(given.tokenizer, given.end_id)
    )


def pack(documents: DataFrame, given: argparse.Namespace) -> None:
    """Write documents as packed training sequences, each with its token ids."""
    pieces = packing.split_into_pieces(
        documents, Encoder(given.tokenizer, given.end_id), given.capacity
    )
    placed = packing.assign_to_sequences(pieces, given.capacity)
    packing.assemble_sequences(placed).write.parquet(given.output)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelcast.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *required_paths: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        own = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        own.set_defaults(action=action)
        own.add_argument("input")
        own.add_argument("output")
        for option in required_paths:
            own.add_argument(option, required=True, metavar="PATH")
        return own

    command(archive).add_argument(
        "--date", default=warc.DEFAULT_DATE, help="of the capture"
    )
    command(extract).add_argument("--model", help="instead of the bundled trees")
    command(train_extractor)
    command(train_toxicity, "--labels")
    command(drop_toxic, "--model")
    command(drop_copies)
    command(drop_near_copies).add_argument(
        "--threshold", type=float, default=Similarity.threshold
    )
    command(drop_contaminated, "--benchmark").add_argument(
        "--fields", nargs="+", default=["text"]
    )
    command(pseudonymize, "--secret-file")
    command(scan_licenses)
    tokenizing = command(tokenize, "--tokenizer")
    packed = command(pack, "--tokenizer")
    for own in (tokenizing, packed):
        own.add_argument(
            "--end-id", type=int, required=True, help="follows each document"
        )
    packed.add_argument("--capacity", type=int, default=packing.DEFAULT_CAPACITY)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    given = _parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    given.action(spark.read.parquet(given.input), given)
