"""Apply one corpus operator to Parquet files, and write its result to a new folder.

Run it as ``python -m fareline.llm``, or pass ``fareline/llm/__main__.py`` to ``spark-submit``.
"""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fareline.llm import bpe
from fareline.llm.jaccard import drop_near_duplicates
from fareline.llm.mixing import mix_sources
from fareline.llm.passages import PassageSearchConfig, remove_repeated_passages
from fareline.llm.personal_data import find_personal_data
from fareline.llm.quality import filter_by_quality, train_quality_model
from fareline.llm.secret_scan import find_secrets, learn_formats
from fareline.llm.spans import redact
from fareline.llm.syncmers import add_fingerprints
from fareline.llm.token_counts import count_tokens
from fareline.llm.vector_join import near_duplicate_vectors
from fareline.session import build_session

Command = Callable[[DataFrame, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status. Fails if the output directory already exists."""
    options = _build_parser().parse_args(argv)
    input_df = (spark or build_session()).read.parquet(options.input)
    options.command(input_df, options).write.parquet(options.output)
    return 0


def _filter_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    """Filter documents with a quality classifier trained on a labelled subset."""
    model = train_quality_model(docs, docs.sparkSession.read.parquet(options.labels))
    return filter_by_quality(docs, model, options.min_score)


def _deduplicate_documents(docs: DataFrame, options: Namespace) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, options.threshold)


def _deduplicate_passages(docs: DataFrame, options: Namespace) -> DataFrame:
    """Return the text for each ID, removing passages that appear in an earlier document."""
    return remove_repeated_passages(
        docs, PassageSearchConfig(options.min_words, options.threshold)
    )


def _group_vectors(rows: DataFrame, options: Namespace) -> DataFrame:
    """Cluster near-duplicate embeddings within each label."""
    return near_duplicate_vectors(rows, options.min_cosine)


def _fingerprint(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add fingerprints that identify a text even after edits."""
    return add_fingerprints(docs)


def _redact_secrets(docs: DataFrame, options: Namespace) -> DataFrame:
    """Redact credentials from each text and add their spans."""
    formats = (
        learn_formats(docs.sparkSession.read.parquet(options.credentials))
        if options.credentials
        else None
    )
    return find_secrets(docs, formats).withColumn(
        "text", redact(col("text"), col("secrets"))
    )


def _redact_personal_data(docs: DataFrame, options: Namespace) -> DataFrame:
    """Redact personal data from each text and add its spans."""
    return find_personal_data(docs).withColumn(
        "text", redact(col("text"), col("personal_data"))
    )


def _mix(docs: DataFrame, options: Namespace) -> DataFrame:
    """Interleave sources by weight, downsampling any that exceed their share."""
    return mix_sources(docs, options.parts, seed=options.seed, interleaved=True)


def _count_tokens(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add the token count of each text."""
    return count_tokens(docs, options.model)


def _encode(docs: DataFrame, options: Namespace) -> DataFrame:
    """Add the token IDs of each text."""
    return bpe.encode(docs, bpe.Vocabulary(options.vocabulary))


def _decode(rows: DataFrame, options: Namespace) -> DataFrame:
    """Add the text decoded from each row's token IDs."""
    return bpe.decode(rows, bpe.Vocabulary(options.vocabulary))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="python -m fareline.llm", description=__doc__.partition("\n")[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command, **positional: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument, help_text in {
            "input": "Parquet files",
            "output": "a new folder",
            **positional,
        }.items():
            subparser.add_argument(argument, help=help_text)
        return subparser

    quality_parser = add_command(
        "keep-good",
        _filter_quality,
        labels="Parquet files of doc_id and quality (1 or 0)",
    )
    quality_parser.add_argument("--min-score", type=float, default=0.5)
    dedup_parser = add_command("drop-copies", _deduplicate_documents)
    passages_parser = add_command("cut-passages", _deduplicate_passages)
    for command_parser in (dedup_parser, passages_parser):
        command_parser.add_argument(
            "--threshold", type=float, default=0.75, help="the least Jaccard similarity"
        )
    passages_parser.add_argument(
        "--min-words", type=int, default=PassageSearchConfig.min_words
    )
    add_command("group-vectors", _group_vectors).add_argument(
        "--min-cosine", type=float, default=0.93
    )
    add_command("fingerprint", _fingerprint)
    add_command("redact-secrets", _redact_secrets).add_argument(
        "--credentials", help="Parquet files of label and credential"
    )
    add_command("redact-personal-data", _redact_personal_data)
    mix_parser = add_command("mix", _mix)
    mix_parser.add_argument(
        "--parts", type=json.loads, help='weights such as {"web": 7, "code": 3}'
    )
    mix_parser.add_argument("--seed", type=int, default=0)
    add_command("count-tokens", _count_tokens, model="a SentencePiece model file")
    add_command("encode", _encode, vocabulary="a tokenizer.json file")
    add_command("decode", _decode, vocabulary="a tokenizer.json file")
    return parser
